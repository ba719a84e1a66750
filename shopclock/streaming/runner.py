"""Run a streaming query with a ``foreachBatch`` sink."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopclock.sinks.folders import make_dir, list_names

_STREAM_MARKER_PREFIX = "_stream-"


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    paths: Sequence[str],
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch of updated rows and its 1-based batch ID.

    Without an ``interval``, return once all currently available files are processed. With one, such
    as ``"1 minute"``, poll for new files until the query is stopped.

    ``paths`` are the table directories that ``write_batch`` writes to. Source progress and any state are stored in
    ``<first path>_checkpoint``. On restart, Spark replays the unfinished batch with the same ID, so
    ``write_batch`` must be idempotent. Streaming state only advances when a batch is read, so ``write_batch``
    must consume the entire batch even if it has nothing left to write.
    """
    checkpoint = f"{paths[0]}_checkpoint"
    _validate_stream_id(stream.sparkSession, checkpoint, paths)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id + 1))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _validate_stream_id(
    spark: SparkSession, checkpoint: str, paths: Sequence[str]
) -> None:
    """Tag a new checkpoint and its tables with one stream ID; raise if a table's ID differs or is missing on resume.

    Otherwise batch IDs could restart and those batches be skipped, or unwritten files be treated as processed.
    """
    has_started = bool(list_names(spark, checkpoint, "offsets"))
    (marker,) = list_names(spark, checkpoint, f"{_STREAM_MARKER_PREFIX}*") or [
        _STREAM_MARKER_PREFIX + uuid.uuid4().hex
    ]
    for path in paths:
        table_markers = list_names(spark, path, f"{_STREAM_MARKER_PREFIX}*")
        if table_markers != [marker] and (table_markers or has_started):
            raise ValueError(
                f"{path} and {checkpoint} don't belong together; restore both, or use a new folder"
            )
    for directory in (checkpoint, *paths):
        make_dir(spark, f"{directory}/{marker}")
