"""Run a streaming query with an idempotent ``foreachBatch`` sink."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stackmine.sources.folders import Folder
from stackmine.sources.scratch import scratch_scope
from stackmine.sources.stores import BatchFolders
from stackmine.sources.tables import Tables


class StreamingJob(Protocol):
    """A streaming job, constructed from a session and an output folder for its checkpoint and tables."""

    def follow(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        """Start the query on the input tables' files. Use the job's ``start`` for any other streaming source."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    result_table: BatchFolders,
    output: Folder,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch not yet committed to ``result_table``.

    After a restart, Spark replays the last micro-batch with the same ID and rows. ``process_batch`` must
    write ``result_table`` last, so that any batch found there is known to be complete.

    ``interval`` is the processing-time trigger, such as ``"1 minute"``. Without it, the query processes
    all available data and stops.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if result_table.has(batch_id):
            # Consume the replayed batch anyway, because Spark commits streaming state only when the batch is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", (output / "checkpoint").path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch_once).start()
