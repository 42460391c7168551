"""Run streaming queries whose micro-batches are applied to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

type ApplyBatch = Callable[[DataFrame, int], object]


def build_stream_writer(
    stream_df: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints under ``output``.

    With a trigger ``interval`` such as '1 minute', the query runs until it is stopped. Without
    one, it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output}/_progress"
    ).trigger(**trigger)


def start_stream(
    stream_df: DataFrame,
    process_batch: ApplyBatch,
    output: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    After a restart, Spark replays the uncommitted batch with the same ID, which the tables use
    to skip writes that were already applied.
    """
    writer = build_stream_writer(stream_df, output, interval)
    return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def with_materialized_batch(process_batch: ApplyBatch) -> ApplyBatch:
    """Wrap ``process_batch`` so that each micro-batch is cached and fully computed first.

    Stateful queries need this because state is committed only when a batch is consumed. A
    replayed batch may not be read by any write, while a new one may be read by several.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.count()
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return process_cached_batch
