"""Message-queue topics (Kafka protocol) read as tables or streams.

A stream starts from the earliest offset of every partition when it has no
checkpoint yet; afterwards the consumed offsets live in the query's
checkpoint, so a restart resumes where the last committed micro-batch ended.
The Kafka connector (``spark-sql-kafka``) must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, stream: bool = True,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topic`` decoded as text (see :func:`decode_records`)."""
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .options(**(options or {})).load())
    return decode_records(raw)


def decode_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows to ``topic, kafka_partition, kafka_offset, msg_key, line, kafka_time``.

    Key and value bytes are decoded as UTF-8 text unchanged; a NULL value
    stays NULL and gives a row like any other record.
    """
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("line"), F.col("timestamp").alias("kafka_time"))
