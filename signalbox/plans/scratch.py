"""Scratch output and checkpoint locations for the predefined streaming queries."""

from pyspark.sql import SparkSession

from signalbox.streaming.runner import StreamSettings
from signalbox.workspace import new_scratch_path


def create_drain_run(spark: SparkSession, run_name: str) -> tuple[str, StreamSettings]:
    """Return a new output path and stream settings that process all available input and then stop."""
    output_path = new_scratch_path(spark, run_name)
    return output_path, StreamSettings(f"{output_path}/progress", drain=True)
