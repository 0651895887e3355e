"""Broker sources: Kafka and Kinesis streams, and envelope files with the same columns.

The Kafka and Kinesis readers need the matching connector on the classpath.
Envelope files (Parquet with the columns a broker source returns) stand in for
a broker in backfills and tests and can be read as a table or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.schemas import KAFKA_ENVELOPE, KINESIS_ENVELOPE


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
               fail_on_data_loss: bool = False, **options: str) -> DataFrame:
    """Stream one topic from ``starting_offsets``; lost offsets are skipped, not fatal."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_kinesis(spark: SparkSession, stream: str, region: str, initial_position: str = "LATEST",
                 fetch_ms: int = 1000, **options: str) -> DataFrame:
    """Stream a Kinesis stream from ``initial_position`` with a bounded fetch time."""
    reader = (spark.readStream.format("kinesis")
              .option("streamName", stream)
              .option("kinesisRegion", region)
              .option("endpointUrl", f"https://kinesis.{region}.amazonaws.com")
              .option("startingPosition", initial_position)
              .option("kinesis.executor.maxFetchTimeInMs", fetch_ms))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def stream_files(spark: SparkSession, folder: str, schema: StructType, name_glob: str | None = None,
                 files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder`` (optionally those matching ``name_glob``) with a
    fixed schema, at most ``files_per_trigger`` files per micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def stream_kafka_envelopes(spark: SparkSession, folder: str, name_glob: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Kafka-shaped envelope files as a stream."""
    return stream_files(spark, folder, KAFKA_ENVELOPE, name_glob, files_per_trigger)


def stream_kinesis_envelopes(spark: SparkSession, folder: str, name_glob: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Kinesis-shaped envelope files as a stream."""
    return stream_files(spark, folder, KINESIS_ENVELOPE, name_glob, files_per_trigger)
