"""Per-partition compaction of the small files left by incremental loads."""

import math
from typing import NamedTuple

from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from commerce_lake.schemas import MARTS, Table
from commerce_lake.sources.literals import literal_table
from commerce_lake.sources.loads import LoadStore, partition_name

TARGET_FILE_BYTES = 128 * 2**20


class CompactionResult(NamedTuple):
    """Per-partition file counts before and after, and superseded directories not yet deleted."""

    file_counts: list[tuple[str, int, int]]
    superseded: list[str]


def compact(
    store: LoadStore, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite partitions that would fit in fewer files of the target size, leaving rows unchanged.

    The new files are committed as one atomic load, so an interruption never loses or duplicates
    rows. Superseded files are deleted if this run wrote them and every stored mart has processed
    their load.
    """
    sizes_before = {
        part: sizes for part, sizes in store.file_sizes(table).items() if part and sizes
    }
    target_counts = {
        part: math.ceil(sum(sizes) / target_bytes)
        for part, sizes in sizes_before.items()
    }
    compacted = store.rewritten_parts(table)
    to_compact = {
        part: n
        for part, n in target_counts.items()
        if n < len(sizes_before[part]) and part not in compacted
    }
    if to_compact:
        plan = literal_table(
            store.spark, to_compact.items(), "part string, nb_files int"
        )
        with_partition = store.read(table, to_compact).withColumn(
            "part", partition_name(table)
        )
        # Broadcast the plan (one row per partition). Shuffling on ``part`` would send each whole
        # partition through a single task.
        with_plan = with_partition.join(broadcast(plan), "part")
        file_index = pmod(xxhash64(*table.key), col("nb_files"))
        repartitioned = with_plan.repartitionByRange(
            sum(to_compact.values()), "part", file_index
        )
        with store.load() as load:
            load.rewrite(table, to_compact, repartitioned)

    refresh_loads = [n for n in map(store.last_written, MARTS) if n is not None]
    superseded = store.drop_superseded(
        table, up_to_load=min(refresh_loads, default=math.inf)
    )
    sizes_after = store.file_sizes(table)
    counts = sorted(
        (part, len(sizes_before[part]), len(sizes_after[part])) for part in sizes_before
    )
    return CompactionResult(counts, superseded)
