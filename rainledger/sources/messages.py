"""Streaming sources for Kafka topics and directories of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.tables import MESSAGES, Table

# The feed has one topic per country; these are ingested by default.
DEFAULT_TOPICS = ("CA", "TZ")
MAX_BATCH_MESSAGES = 1_000_000


@dataclass(frozen=True)
class TriggerPolicy:
    """The trigger interval and stop condition of a streaming query.

    A micro-batch starts every ``interval`` or, if that is None, as soon as the previous one ends.
    If ``until`` is given, the query runs until that event is set. Otherwise it stops once all
    available input is processed.
    """

    interval: str | None = None
    until: Event | None = None


@dataclass(frozen=True)
class BrokerSource:
    """A Kafka source that reads from the earliest offset. Requires Spark's Kafka connector.

    ``max_messages`` limits the micro-batch size; see :class:`TriggerPolicy` for ``interval`` and
    ``until``. ``options`` are passed to the connector, for example for authentication.
    """

    servers: str
    max_messages: int = MAX_BATCH_MESSAGES
    interval: str | None = "1 second"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    until: Event | None = None

    @property
    def pace(self) -> TriggerPolicy:
        return TriggerPolicy(self.interval, self.until)

    def reader_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_messages),
            **subscription,
            **self.options,
        }


@dataclass(frozen=True)
class FolderSource:
    """A file source that reads the oldest files first, at most ``max_files`` per micro-batch."""

    path: str
    max_files: int | None = None
    interval: str | None = None
    until: Event | None = None

    @property
    def pace(self) -> TriggerPolicy:
        return TriggerPolicy(self.interval, self.until)

    def reader_options(self) -> dict[str, str]:
        # By default Spark skips files a week older than the newest, but late data must be kept.
        options = {"maxFileAge": "36500d"}
        if self.max_files is not None:
            options["maxFilesPerTrigger"] = str(self.max_files)
        return options

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the directory's Parquet files as a streaming DataFrame with the table's schema."""
        reader = spark.readStream.schema(table.schema).options(**self.reader_options())
        return reader.parquet(self.path)


MessageSource = BrokerSource | FolderSource


def read_observation_stream(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
) -> DataFrame:
    """Subscribe to ``topics``, or to all topics if None. Both source types have the same schema."""
    if isinstance(source, BrokerSource):
        reader = spark.readStream.format("kafka").options(
            **source.reader_options(topics)
        )
        return decode_kafka_records(reader.load())
    messages_df = source.stream(spark, MESSAGES)
    return (
        messages_df
        if topics is None
        else messages_df.filter(F.col("topic").isin(list(topics)))
    )


def decode_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message table's schema, decoding key and value as UTF-8."""
    column_mapping = {
        "partition": "partition_id",
        "offset": "msg_offset",
        "timestamp": "received_at",
        "key": "msg_key",
        "value": "payload",
    }
    return MESSAGES.conform(records_df.withColumnsRenamed(column_mapping))
