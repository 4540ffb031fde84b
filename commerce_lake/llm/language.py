"""Identify languages using prediction by partial matching (PPM).

Each language has a tree of byte contexts, with counts of the bytes that followed them. A byte is
encoded in its longest known context; if it was never seen there, the model escapes to the next
shorter context. Escape probabilities use method C, and bytes ruled out by a longer context are
excluded (Moffat, 1990). Counts are not updated during scoring, and each text is assigned the
language with the shortest code length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, shiftright, struct

from commerce_lake.llm.blocks import TextBlock, find_run_bounds, iter_text_blocks
from commerce_lake.llm.corpus import deduplicate_by_doc_id, select_texts
from commerce_lake.llm.workspace import store
from commerce_lake.operators.keys import union_by_name

MAX_ORDER = 3
UNDETERMINED = "und"
# This byte never appears in UTF-8, so it can safely pad the context at the start of a text.
START_PADDING_BYTE = 0xFF
BLOCK_BYTES = 2**21
MAX_BROADCAST_COUNTS = 2**21


class _ContextLevel(NamedTuple):
    """Contexts of one order and the counts of their n-grams (a context plus the next byte).

    ``excluded`` is the total count of a context's next bytes in its parent, the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> DataFrame:
    """Train context trees on ``doc_id, text, lang`` rows and return ``lang, order, gram, count``.

    Every byte of every text is counted. Rows with a null language or text are ignored.
    """
    examples = deduplicate_by_doc_id(
        labelled_docs.select("doc_id", "text", "lang")
    ).dropna()

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for block in iter_text_blocks([lang_batch], 2 * BLOCK_BYTES):
                    grams, counts = np.unique(
                        _encode_max_order_grams(block), return_counts=True
                    )
                    columns = [
                        pa.repeat(lang, len(grams)),
                        grams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    return store(
        examples.mapInArrow(count_grams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", explode(sequence(lit(0), lit(MAX_ORDER))))
        .groupBy(
            "lang", "order", expr("gram % shiftleft(256L, 8 * order)").alias("gram")
        )
        .agg(F.sum("count").alias("count")),
        "context-trees",
    )


def code_lengths(
    texts: DataFrame, model: DataFrame, max_counts: int = MAX_BROADCAST_COUNTS
) -> DataFrame:
    """Compute each ``doc_id, text`` row's exact code length per language as ``doc_id, lang, bits``.

    All contexts that end in the same byte form one branch of a tree, with at most 256 ** 3 n-grams
    of each order. Branches are broadcast in batches of up to ``max_counts`` n-grams. A larger model
    takes multiple passes over the texts, and the bits from each pass are summed.
    """
    branch = shiftright("gram", 8).bitwiseAND(0xFF)
    branch_sizes = model.groupBy("lang", branch).count().collect()
    passes = _plan_passes(
        {(lang, byte): size for lang, byte, size in branch_sizes}, max_counts
    )
    pass_scores = []
    for branches in passes:
        predicate = lit(False)
        for lang, lang_branches in branches.items():
            in_pass = (col("order") == 0) | branch.between(
                lang_branches[0], lang_branches[-1]
            )
            predicate |= (col("lang") == lang) & in_pass
        pass_scores.append(
            _score_branches(texts, model.filter(predicate).toArrow(), branches)
        )
    return (
        union_by_name(pass_scores)
        .groupBy("doc_id", "lang")
        .agg(F.sum("bits").alias("bits"))
    )


def identify_language(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each document's language and return ``doc_id, lang_pred, score``.

    ``score`` is the predicted language's normalized likelihood. Ties are broken alphabetically.
    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    is empty. Texts are never truncated, and empty input returns no rows. See ``select_texts`` for
    the handling of id edge cases and extra columns.
    """
    texts = select_texts(docs)
    lengths = code_lengths(texts.filter(col("text").rlike(r"\p{L}")), model)
    min_bits = F.min("bits").over(Window.partitionBy("doc_id"))
    predictions = (
        lengths.withColumn("likelihood", F.pow(lit(2), min_bits - col("bits")))
        .groupBy("doc_id")
        .agg(
            F.min(struct(F.round("bits", 6), "lang"))["lang"].alias("lang_pred"),
            (1 / F.sum("likelihood")).alias("score"),
        )
    )
    all_docs = texts.select("doc_id").join(predictions, "doc_id", "left")
    return all_docs.fillna({"lang_pred": UNDETERMINED, "score": 0.0})


def _plan_passes(
    sizes: dict[tuple[str, int], int], max_counts: int
) -> list[dict[str, list[int]]]:
    """Split the model into passes, each covering a consecutive range of branches per language."""
    passes, pass_size = [{}], 0
    for lang in sorted({lang for lang, _ in sizes}):
        for byte in range(256):
            branch_size = sizes.get((lang, byte), 0)
            if pass_size and branch_size and pass_size + branch_size > max_counts:
                passes.append({})
                pass_size = 0
            passes[-1].setdefault(lang, []).append(byte)
            pass_size += branch_size
    return passes


def _score_branches(
    texts: DataFrame, counts: pa.Table, branches: dict[str, list[int]]
) -> DataFrame:
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(counts.sort_by("gram"))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = broadcast_counts.value
        trees = {
            lang: _build_context_tree(table.filter(pc.equal(table["lang"], lang)))
            for lang in branches
        }
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            encoded = pa.array(_encode_max_order_grams(block)).dictionary_encode()
            grams = encoded.dictionary.to_numpy().astype(np.int64)
            indices = encoded.indices.to_numpy()
            non_empty = np.diff(block.bounds) > 0
            for lang, tree in trees.items():
                costs = _bits(tree, grams) * np.isin(grams >> 8 & 0xFF, branches[lang])
                bits = np.zeros(len(non_empty))
                bits[non_empty] = np.add.reduceat(
                    costs.take(indices), block.bounds[:-1][non_empty]
                )
                columns = [block.doc_ids, pa.repeat(lang, len(bits)), bits]
                yield pa.record_batch(columns, ["doc_id", "lang", "bits"])

    lengths = texts.mapInArrow(score_batches, "doc_id bigint, lang string, bits double")
    scored = store(lengths, "code-lengths")
    broadcast_counts.unpersist()
    return scored


def _encode_max_order_grams(block: TextBlock) -> np.ndarray:
    """Pack each byte and the three bytes before it into a uint32, with the current byte lowest."""
    padded = np.concatenate(
        [np.full(MAX_ORDER, START_PADDING_BYTE, np.uint8), block.data]
    )
    grams = np.ndarray(len(block.data), ">u4", padded, strides=(1,)).astype(np.uint32)
    for offset in range(MAX_ORDER):
        indices_to_pad = block.bounds[:-1][np.diff(block.bounds) > offset] + offset
        grams[indices_to_pad] |= ~np.uint32(256 ** (offset + 1) - 1)
    return grams


def _build_context_tree(table: pa.Table) -> list[_ContextLevel]:
    """Build one language's tree levels, root first, from counts already sorted by ``gram``."""
    orders, all_grams, all_counts = (
        table[name].to_numpy() for name in ("order", "gram", "count")
    )
    levels = []
    for order in np.unique(orders).tolist():
        grams, counts = all_grams[orders == order], all_counts[orders == order]
        bounds = find_run_bounds(grams >> 8)
        parent_counts = np.zeros_like(counts)
        if levels:
            parent_counts = levels[-1].counts[
                np.searchsorted(levels[-1].grams, grams % 256**order)
            ]
        totals, excluded = (
            np.add.reduceat(values, bounds[:-1]) for values in (counts, parent_counts)
        )
        contexts = grams[bounds[:-1]] >> 8
        levels.append(
            _ContextLevel(grams, counts, contexts, totals, np.diff(bounds), excluded)
        )
    return levels


def _bits(tree: list[_ContextLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of the last byte of each n-gram."""
    probability = np.ones(len(grams))
    pending = np.arange(len(grams))
    n_excluded, excluded_total = np.zeros((2, len(grams)), np.int64)
    for order, level in reversed(list(enumerate(tree))):
        suffixes = grams[pending] % 256 ** (order + 1)
        context_idx, context_found = _search_sorted(level.contexts, suffixes >> 8)
        gram_idx, gram_found = _search_sorted(level.grams, suffixes)
        escapes = np.where(
            context_found, level.distinct[context_idx] - n_excluded[pending], 0
        )
        total = level.totals[context_idx] - excluded_total[pending] + escapes
        weight = np.where(gram_found, level.counts[gram_idx], escapes)
        probability[pending] *= np.divide(
            weight, total, np.ones(len(suffixes)), where=escapes > 0
        )
        n_excluded[pending] += escapes
        excluded_total[pending] = np.where(
            context_found, level.excluded[context_idx], 0
        )
        pending = pending[~gram_found]
    probability[pending] /= 256 - n_excluded[pending]
    return -np.log2(probability)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
