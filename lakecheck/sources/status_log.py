"""The pipeline status log: a Kafka topic, or files with Kafka's record columns."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakecheck.schemas import STATUS_LOG_RECORD


@dataclass(frozen=True)
class KafkaSource:
    """A topic on a Kafka cluster; ``options`` are passed as ``kafka.*`` settings
    (security protocol, SASL mechanism and JAAS config, SSL stores)."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


def _kafka_reader(reader, source: KafkaSource):
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", source.bootstrap_servers)
              .option("subscribe", source.topic)
              .option("startingOffsets", "earliest"))
    for key, value in source.options.items():
        reader = reader.option(key if key.startswith("kafka.") else f"kafka.{key}", value)
    return reader


def read_status_log(spark: SparkSession, source) -> DataFrame:
    """Replay all topic partitions from the earliest offset to the current end.

    Columns: topic, partition, offset, timestamp, key, value (Kafka's names).
    """
    if isinstance(source, KafkaSource):
        return (_kafka_reader(spark.read, source).option("endingOffsets", "latest").load()
                .select("topic", "partition", "offset", "timestamp", "key", "value"))
    paths = [source] if isinstance(source, str) else list(source)
    return spark.read.schema(STATUS_LOG_RECORD).parquet(*paths)


def read_status_log_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None,
                           max_offsets_per_trigger: int | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """The status log as a stream, starting from the earliest record.

    A file source watches a folder; ``file_glob`` keeps only matching files and
    folders of files (for a log exported beside other tables).
    """
    if isinstance(source, KafkaSource):
        reader = _kafka_reader(spark.readStream, source)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
    reader = spark.readStream.schema(STATUS_LOG_RECORD)
    if file_glob:
        # The empty choice makes any name a pattern; Spark refuses to stream from the plain path of one file.
        source = f"{source.rstrip('/')}/{file_glob}{{}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
