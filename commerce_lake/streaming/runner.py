"""Run streams with exactly-once batch writes, and replay archived feeds through them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commerce_lake.concurrency import run_concurrently
from commerce_lake.sources.feeds import deliver_in_order, split_into_loads
from commerce_lake.sources.loads import Load, LoadStore

# Groups of streams in dependency order: each stage reads the output of earlier stages.
Stages = Sequence[Sequence[DataStreamWriter]]


def build_store_writer(
    store: LoadStore,
    stream_df: DataFrame,
    process_batch: Callable[[Load, DataFrame], object],
    after_batch: Callable[[], None] = lambda: None,
) -> DataStreamWriter:
    """Build a writer that commits batch ``n`` as load ``n + 1``, reserving load 0 for initial state.

    Spark may replay the last batch after a restart. It is skipped if its load is already committed.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 not in store.load_numbers():
            with store.load(batch_id + 1) as load:
                process_batch(load, batch)
        after_batch()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoint")


def run(spark: SparkSession, stages: Stages, every: str | None = None) -> None:
    """Run the stages sequentially until each has processed all available data.

    If ``every`` is set, run all stages concurrently and indefinitely at that trigger interval.
    If a stream fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        for streams in stages:
            queries.extend(stream.trigger(**trigger).start() for stream in streams)
            if not every:
                for query in queries:
                    query.awaitTermination()
        while every and not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def replay(
    spark: SparkSession,
    feeds_by_inbox: dict[str, DataFrame],
    stages: Stages,
    nb_loads: int,
) -> None:
    """Backfill by writing archived feeds to their inboxes by period, running the stages after each."""
    for feed_splits in split_into_loads(list(feeds_by_inbox.values()), nb_loads):
        run_concurrently(
            spark,
            *(
                partial(deliver_in_order, *args)
                for args in zip(feed_splits, feeds_by_inbox)
            ),
        )
        run(spark, stages)
