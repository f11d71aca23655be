"""Run streaming queries with triggers, checkpoints and restarts."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalbox.retries import run_with_retries

# Receives a micro-batch and a unique batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and restart settings for a streaming job.

    The job checkpoints to the ``progress`` folder after every batch and resumes from there on restart.
    With ``drain``, it processes all available data and returns; otherwise it triggers a batch every
    ``interval_s`` seconds until it is stopped.
    """

    progress: str
    drain: bool = False
    interval_s: float = 30
    restarts: int = 3
    restart_delay_s: float = 10

    @property
    def checkpoint(self) -> str:
        """The Structured Streaming checkpoint location."""
        return f"{self.progress}/checkpoint"

    def part(self, name: str) -> "StreamSettings":
        """Return settings with a separate progress subfolder for one query of a multi-query job."""
        return replace(self, progress=f"{self.progress}/{name}")


def build_stream_writer(
    stream: DataFrame, settings: StreamSettings
) -> DataStreamWriter:
    """Build a writer with the trigger and checkpoint location from ``settings``, leaving the sink unset."""
    writer = stream.writeStream.option("checkpointLocation", settings.checkpoint)
    if settings.drain:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{round(settings.interval_s * 1000)} milliseconds"
    )


def build_foreach_batch_writer(
    stream: DataFrame, handler: BatchHandler, settings: StreamSettings
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler``.

    Select and filter ``stream`` first: projections and filters inside the handler are not pushed down to the scan.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"batch-{batch_id:010d}-{query_id}")

    return build_stream_writer(stream, settings).foreachBatch(process_batch)


def parse_batch_id(batch_name: str) -> int:
    """Extract Spark's batch ID from the batch name passed to a handler."""
    return int(batch_name.split("-")[1])


def run_streams(settings: StreamSettings, *writers: DataStreamWriter) -> None:
    """Run streaming queries until they terminate, restarting on failure.

    In drain mode they run sequentially, so each query sees the full output of the previous ones.
    """
    for writer_group in (
        [[writer] for writer in writers] if settings.drain else [writers]
    ):
        run_with_retries(
            lambda: _run_until_any_terminates(writer_group),
            settings.restarts,
            settings.restart_delay_s,
        )


def run_batches(
    stream: DataFrame, handler: BatchHandler, settings: StreamSettings
) -> None:
    """Run a single streaming query with ``handler`` as its ``foreachBatch`` sink."""
    run_streams(settings, build_foreach_batch_writer(stream, handler, settings))


def _run_until_any_terminates(writers: list[DataStreamWriter]) -> None:
    queries = []
    try:
        queries.extend(writer.start() for writer in writers)
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
