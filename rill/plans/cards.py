"""Card transaction jobs: the packaged table copy and the hourly spend report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.time import truncate_hour
from rill.session import work_dir
from rill.sinks.files import insert_by_position, register_sink_table
from rill.sources.tables import load

#: Row types of the spend sink and the spend report sink.
TRANSACTIONS_SCHEMA = "txn_id BIGINT, account_id BIGINT, txn_time TIMESTAMP_NTZ, amount DECIMAL(10,2)"
SPEND_REPORT_SCHEMA = "account_id BIGINT, log_ts TIMESTAMP_NTZ, amount DECIMAL(20,2)"


def transactions_table_copy(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Scan the registered transactions source into the registered spend sink unchanged.

    The source is registered as a view, the sink as a table with a declared
    row type; the insert matches columns by position.  Returns the sink.
    """
    source = f"transactions_{abs(hash(folder)) % 10**8}"
    load(spark, folder, "card_transactions").createOrReplaceTempView(source)
    sink = register_sink_table(spark, "spend_sink", TRANSACTIONS_SCHEMA,
                               target or work_dir(spark, "spend-sink"))
    insert_by_position(spark.table(source), sink)
    return spark.table(sink)


def hourly_spend(transactions: DataFrame) -> DataFrame:
    """Exact total amount per account and hour (``txn_time`` rounded down)."""
    return (transactions.groupBy("account_id", truncate_hour("txn_time").alias("log_ts"))
            .agg(F.sum("amount").cast("decimal(20,2)").alias("amount")))


def hourly_spend_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Hourly spend per account, inserted into the spend report sink and read back."""
    report = hourly_spend(load(spark, folder, "card_transactions"))
    sink = register_sink_table(spark, "spend_report", SPEND_REPORT_SCHEMA,
                               target or work_dir(spark, "spend-report"))
    insert_by_position(report, sink)
    return spark.table(sink)


TRANSACTIONS_TABLE_COPY_SQL = "SELECT txn_id, account_id, txn_time, amount FROM card_transactions"

HOURLY_SPEND_REPORT_SQL = """
SELECT account_id, date_trunc('hour', txn_time) AS log_ts, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM card_transactions GROUP BY ALL
"""
