"""Streaming jobs over folders of arriving files.

Every ``start_*`` function builds one or more streaming queries and starts
them.  ``checkpoint`` folders hold the consumed files or offsets and the
operator state; restarting with the same folder resumes exactly where the
job stopped.  ``trigger`` is a ``DataStreamWriter.trigger`` keyword dict:
``{"processingTime": "10 seconds"}`` for a continuous job that commits every
ten seconds, ``{"availableNow": True}`` to process what has arrived and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rill.functions.time import day_string, epoch_us_of, utc_now
from rill.plans.envelopes import unwrap
from rill.plans.locations import coordinates, enrich_with_replies
from rill.plans.orders import order_projection
from rill.sinks.files import CSV_OPTIONS, escape_breaks
from rill.sources.delimited import ACTION_SCHEMA, line_blocks, number_lines, parse_lines, stream_numbered_lines
from rill.streaming.changelog import StreamChangelog
from rill.streaming.keyed import KeyedTable
from rill.streaming.ordered import StreamAsOfJoin, StreamRollingCount, in_time_order
from rill.streaming.state import computed_once, state_on_disk

NOW = {"availableNow": True}
EVERY_10S = {"processingTime": "10 seconds"}


def file_stream(spark: SparkSession, path: str, schema: T.StructType | str,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a folder as a stream of new files with a declared schema.

    ``max_files_per_trigger`` bounds the files taken per micro-batch (all
    new files when None).
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict = EVERY_10S,
                    mode: str = "append", fmt: str = "parquet") -> StreamingQuery:
    """Write a streaming DataFrame to files (Parquet, CSV, ...) with exactly-once commits."""
    return _file_sink(df, path, checkpoint, trigger, mode, fmt)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, mode: str = "append",
               fmt: str = "parquet") -> StreamingQuery:
    if fmt == "csv":
        return (escape_breaks(df).writeStream.format("csv").options(**CSV_OPTIONS).outputMode(mode).option("path", path)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    return (df.writeStream.format(fmt).outputMode(mode).option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _batch_sink(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict, mode: str = "update") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def wait(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Block until the queries stop; re-raise a query's failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _action_rows(batch: DataFrame) -> DataFrame:
    """Typed rows of the action files in a micro-batch of line blocks."""
    return parse_lines(number_lines(batch.sparkSession, batch), ACTION_SCHEMA, sep="|", mode="tolerant")


def start_action_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                        root: str | None = None, trigger: dict = EVERY_10S,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest new pipe-delimited action files of any size into a typed Parquet table.

    Lines are numbered per file, comment and blank lines skipped, lines with
    the wrong field count dropped and unparsable fields set to NULL.  Each
    micro-batch is stored under its id (``batch_id``), so a restart neither loses
    nor repeats lines.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _action_rows(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    lines = line_blocks(spark, source, root if root is not None else source, True, max_files_per_trigger)
    return _batch_sink(lines, write_batch, checkpoint, trigger, "append")


def start_envelope_unwrap(spark: SparkSession, source: str, typed_target: str, quarantine_target: str,
                          checkpoint: str, trigger: dict = EVERY_10S) -> list[StreamingQuery]:
    """Decode arriving review envelopes into a typed table and a quarantine.

    Two queries read the same source, each with its own checkpoint and
    exactly-once file sink; every envelope lands in exactly one of them.
    """
    schema = "envelope_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
    events, _ = unwrap(file_stream(spark, source, schema))
    _, rejects = unwrap(file_stream(spark, source, schema))
    return [_file_sink(events.drop("received_at"), typed_target, f"{checkpoint}/typed", trigger),
            _file_sink(rejects, quarantine_target, f"{checkpoint}/quarantine", trigger)]


ORDER_SCHEMA = ("order_id BIGINT, user_id BIGINT, product STRING, amount INT, currency STRING, "
                "rowtime BIGINT, arrival_time TIMESTAMP_NTZ")
SHOPPER_SCHEMA = "user_id BIGINT, name STRING, age INT, city STRING, signup_time TIMESTAMP_NTZ"
HIT_SCHEMA = "hit_id BIGINT, userid INT, page STRING, hit_time TIMESTAMP_NTZ"


def start_distinct_orders(spark: SparkSession, source: str, target: str, checkpoint: str, repeats_within: str | None = None,
                          trigger: dict = EVERY_10S) -> StreamingQuery:
    """Append every distinct whole order record when it is first seen, and never again.

    All columns are compared, NULL equal to NULL.  The records seen are kept in state on
    disk, for ever or, with ``repeats_within`` (such as ``"2 days"``), until the newest
    ``arrival_time`` is so far past them.
    """
    rows = file_stream(spark, source, ORDER_SCHEMA)
    if repeats_within:
        timed = rows.withColumn("_at", F.timestamp_micros(epoch_us_of("arrival_time"))).withWatermark("_at", repeats_within)
        rows = timed.dropDuplicatesWithinWatermark(rows.columns).drop("_at")
    else:
        rows = rows.dropDuplicates()
    with state_on_disk(spark):
        return _file_sink(rows, target, checkpoint, trigger)


def start_user_counts(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                      trigger: dict = EVERY_10S) -> StreamingQuery:
    """Running order count per user kept in a keyed table (NULL user is a key).

    ``update`` mode hands each micro-batch the new totals of the changed
    users; the keyed table stores totals, so a replayed batch is a no-op.
    """
    counts = file_stream(spark, source, ORDER_SCHEMA).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    return _batch_sink(counts, table.write_batch, checkpoint, trigger)


def start_daily_views_upsert(spark: SparkSession, source: str,
                             upsert: Callable[[DataFrame, int], None], checkpoint: str,
                             trigger: dict = EVERY_10S) -> StreamingQuery:
    """Daily page views per ``yyyy-MM-dd`` kept current in a keyed table.

    ``upsert`` receives each micro-batch's changed days with their totals:
    :meth:`KeyedTable.write_batch`, or a function calling
    :func:`rill.sinks.jdbc.upsert_jdbc` for a database table keyed by day.
    """
    views = file_stream(spark, source, HIT_SCHEMA).groupBy(
        day_string("hit_time").alias("day_str")).agg(F.count(F.lit(1)).alias("pv"))
    return _batch_sink(views, upsert, checkpoint, trigger)


def order_shopper_stream(spark: SparkSession, orders_source: str, shoppers_source: str) -> DataFrame:
    """Stream-stream inner join of orders to shoppers on user id, no time bound.

    Either side may arrive first; both sides are kept in state.
    """
    o = file_stream(spark, orders_source, ORDER_SCHEMA).select("order_id", "user_id", "product", "amount")
    s = file_stream(spark, shoppers_source, SHOPPER_SCHEMA).select(
        F.col("user_id").alias("s_user_id"), "name", "age")
    return (o.join(s, o.user_id == s.s_user_id, "inner")
            .select("order_id", "user_id", "product", "amount", "name", "age"))


def start_order_shopper_join(spark: SparkSession, orders_source: str, shoppers_source: str,
                             target: str, checkpoint: str, trigger: dict = EVERY_10S) -> StreamingQuery:
    """Append the joined order-shopper rows to a Parquet table."""
    return _file_sink(order_shopper_stream(spark, orders_source, shoppers_source), target, checkpoint, trigger)


def start_young_join(spark: SparkSession, orders_source: str, shoppers_source: str, joined: str,
                     checkpoint: str, max_age: int = 27, trigger: dict = EVERY_10S) -> StreamingQuery:
    """First half of the young-shopper spend job: append joined orders of
    shoppers younger than ``max_age`` to the ``joined`` folder.

    Spark does not allow an unwindowed aggregate after a stream-stream join,
    so the job runs as two queries; :func:`start_young_totals` is the second.
    """
    rows = order_shopper_stream(spark, orders_source, shoppers_source).where(F.col("age") < max_age)
    return _file_sink(rows, joined, checkpoint, trigger)


JOINED_SCHEMA = "order_id BIGINT, user_id BIGINT, product STRING, amount INT, name STRING, age INT"


def start_young_totals(spark: SparkSession, joined: str, table: KeyedTable, checkpoint: str,
                       trigger: dict = EVERY_10S) -> StreamingQuery:
    """Second half: total amount per exact name, upserted into a keyed table."""
    totals = (file_stream(spark, joined, JOINED_SCHEMA)
              .groupBy("name").agg(F.sum("amount").cast("bigint").alias("total")))
    return _batch_sink(totals, table.write_batch, checkpoint, trigger)


def start_processing_time_stamp(spark: SparkSession, source: str, target: str, checkpoint: str,
                                trigger: dict = EVERY_10S) -> StreamingQuery:
    """Every order plus ``proc_time``, the UTC wall clock of the micro-batch that handled it."""
    rows = file_stream(spark, source, ORDER_SCHEMA).withColumn("proc_time", utc_now())
    return _file_sink(rows, target, checkpoint, trigger)


def start_projection(spark: SparkSession, source: str, target: str, checkpoint: str,
                     trigger: dict = EVERY_10S) -> StreamingQuery:
    """Orders with amount other than 3 as an insert-only changelog (append mode)."""
    return _file_sink(order_projection(file_stream(spark, source, ORDER_SCHEMA)), target, checkpoint, trigger)


def start_window_sums(spark: SparkSession, source: str, target: str, checkpoint: str,
                      minutes: int, delay: str = "10 seconds", trigger: dict = EVERY_10S,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-user amount sums in event-time tumbling windows of ``minutes``.

    Event time is ``rowtime`` (epoch ms) under a ``delay`` watermark; append
    mode emits each window once, when the watermark closes it, and rows
    behind the watermark are dropped.
    """
    rows = (file_stream(spark, source, ORDER_SCHEMA, max_files_per_trigger)
            .withColumn("event_time", F.timestamp_millis("rowtime"))
            .withWatermark("event_time", delay))
    sums = (rows.groupBy(F.window("event_time", f"{minutes} minutes").alias("w"), "user_id")
            .agg(F.sum("amount").cast("bigint").alias("amount_sum"))
            .select("user_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "amount_sum",
                    F.lit(minutes).alias("window_minutes")))
    return _file_sink(sums, target, checkpoint, trigger)


def start_proctime_hourly_avg(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                              trigger: dict = EVERY_10S) -> StreamingQuery:
    """Hourly tumbling average of user ids over processing time, kept per window.

    The average is an INT, truncated toward zero; hits without a user id do not count in it.
    """
    hits = file_stream(spark, source, HIT_SCHEMA).withColumn("proc_time", F.current_timestamp())
    avg = (hits.groupBy(F.window("proc_time", "1 hour").alias("w"))
           .agg(F.expr("cast(sum(userid) div nullif(count(userid), 0) as int)").alias("avg_userid"),
                F.count(F.lit(1)).alias("hits"))
           .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                   F.col("w.end").cast("timestamp_ntz").alias("window_end"), "avg_userid", "hits"))
    return _batch_sink(avg, table.write_batch, checkpoint, trigger)


def start_rolling_count(spark: SparkSession, source: str, target: str, checkpoint: str,
                        root: str | None = None, delay_ms: int = 5_000, trigger: dict = EVERY_10S,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rolling three-row count per key over action files read as a stream.

    Rows are ordered by event time (then file name and line number).  A row
    leaves once the newest one is ``delay_ms`` past it, and rows arriving
    later than that are dropped.
    """
    lines = stream_numbered_lines(spark, source, root if root is not None else source, max_files_per_trigger)
    rows = parse_lines(lines, ACTION_SCHEMA, sep="|", mode="tolerant").select("file_name", "line_no", "a", "rowtime")
    counts = StreamRollingCount(target, f"{checkpoint}/rolling", "a", "rowtime", ["rowtime", "file_name", "line_no"])
    with state_on_disk(spark):
        return _batch_sink(in_time_order([rows], "rowtime", 1000, f"{delay_ms} milliseconds"), computed_once(counts.write_batch),
                           checkpoint, trigger, "append")


def start_young_spend_changelog(spark: SparkSession, joined: str, target: str, checkpoint: str,
                                trigger: dict = EVERY_10S) -> StreamingQuery:
    """Young-shopper spend totals per name as an add/withdraw changelog.

    Reads the joined rows appended by :func:`start_young_join`; within a
    micro-batch rows apply in order id order.
    """
    rows = file_stream(spark, joined, JOINED_SCHEMA)
    changes = StreamChangelog(target, ["name"], ["order_id"], F.floor(F.col("order_id") / 1_000_000), "amount", "sum", "total")
    return _batch_sink(rows, changes.write_batch, checkpoint, trigger, "append")


RATE_SCHEMA = "rate_id BIGINT, r_currency STRING, r_rate BIGINT, rate_time TIMESTAMP_NTZ"


def start_conversion(spark: SparkSession, orders_source: str, rates_source: str, target: str,
                     checkpoint: str, delay_us: int = 0, trigger: dict = EVERY_10S) -> StreamingQuery:
    """Orders priced at the rate current at their processing time, both read as streams.

    ``arrival_time`` stands for an order's processing time and ``rate_time``
    for a version's.  An order is held until both streams are ``delay_us``
    past its time, then priced and published once.
    """
    orders = file_stream(spark, orders_source, ORDER_SCHEMA).select(
        "order_id", "currency", "amount", epoch_us_of("arrival_time").alias("at"))
    rates = file_stream(spark, rates_source, RATE_SCHEMA).select(
        "r_currency", "rate_id", "r_rate", epoch_us_of("rate_time").alias("at"))
    converted = (F.col("amount").cast("bigint") * F.col("r_rate")).alias("converted")
    priced = StreamAsOfJoin(target, f"{checkpoint}/as-of", "rate_id", [converted])
    both = priced.tagged(orders, "currency", "at", rates, "r_currency", "at")
    with state_on_disk(spark):
        return _batch_sink(in_time_order(both, "_time", 1, f"{delay_us} microseconds"), computed_once(priced.write_batch),
                           checkpoint, trigger, "append")


def _hour_of_arrival() -> Column:
    return F.floor(epoch_us_of("arrival_time") / 3_600_000_000)


def start_count_changelog(spark: SparkSession, source: str, target: str, checkpoint: str,
                          trigger: dict = EVERY_10S, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running per-user order count (rows with a product) as an add/withdraw changelog.

    Files arrive in arrival order; within a micro-batch rows apply by
    ``arrival_time`` then ``order_id``.  The per-user state (count and change
    number) carries across micro-batches and restarts.
    """
    rows = file_stream(spark, source, ORDER_SCHEMA, max_files_per_trigger)
    changes = StreamChangelog(target, ["user_id"], ["arrival_time", "order_id"], _hour_of_arrival(), "product", "count", "cnt")
    return _batch_sink(rows, changes.write_batch, checkpoint, trigger, "append")


def start_currency_total_changelog(spark: SparkSession, source: str, target: str, checkpoint: str,
                                   currency: str = "Euro", trigger: dict = EVERY_10S,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running total of one currency's order amounts as an add/withdraw changelog."""
    rows = (file_stream(spark, source, ORDER_SCHEMA, max_files_per_trigger)
            .where(F.col("currency") == currency))
    changes = StreamChangelog(target, ["currency"], ["arrival_time", "order_id"], _hour_of_arrival(), "amount", "sum", "total")
    return _batch_sink(rows, changes.write_batch, checkpoint, trigger, "append")


LOCATION_RECORD_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, msg_key STRING, value STRING, "
                          "kafka_time TIMESTAMP_NTZ")


def start_feed_decode(spark: SparkSession, records: DataFrame, target: str, checkpoint: str,
                      trigger: dict = EVERY_10S) -> StreamingQuery:
    """Decode a stream of queue records into ``(topic, kafka_partition, kafka_offset, line)``.

    ``records`` is either the topic as :func:`rill.sources.queue.read_topic`
    returns it (earliest offsets first, consumed offsets kept in
    ``checkpoint``; the value already decoded as ``line``) or a stream of
    stored records with a ``value`` column.  Every record gives one row, NULL
    and malformed values included.
    """
    text = F.col("line") if "line" in records.columns else F.col("value").cast("string")
    decoded = records.select("topic", "kafka_partition", "kafka_offset", text.alias("line"))
    return _file_sink(decoded, target, checkpoint, trigger)


def start_location_enrichment(spark: SparkSession, records: DataFrame, target: str, quarantine: str, checkpoint: str,
                              replies_for: Callable[[DataFrame], DataFrame], trigger: dict = EVERY_10S) -> StreamingQuery:
    """Add the province to a stream of location records; short records go to ``quarantine``.

    ``replies_for`` takes a micro-batch's distinct coordinates (``coord_key``) and
    returns ``coord_key, http_status, body`` for those that the service answered:
    :func:`rill.plans.locations.ask_service`, or a table of stored replies.  Both
    outputs are stored under the batch id, so a replayed batch repeats nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enriched, short = enrich_with_replies(batch, replies_for(coordinates(batch)))
        enriched.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        short.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return _batch_sink(records, write_batch, checkpoint, trigger, "append")
