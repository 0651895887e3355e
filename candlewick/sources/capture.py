"""Capture files: JSON Lines of trades, read as a table or streamed file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.schemas import CAPTURED_TRADE


def read_capture(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a JSON Lines capture. Without ``schema`` Spark infers one, at the cost of an
    extra pass; columns then come in alphabetical order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def stream_capture(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                   schema: StructType = CAPTURED_TRADE, fmt: str = "json",
                   name_glob: str | None = None) -> DataFrame:
    """Capture files as a stream with a fixed schema, at most ``files_per_trigger`` files per batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.load(path)
