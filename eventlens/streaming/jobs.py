"""Streaming queries over the message topic and the event table.

Every query takes a streaming DataFrame and a checkpoint folder, so a restart
resumes from the first unread input with its aggregation state. Triggers are
parameters: ``{"availableNow": True}`` catches up and stops, and
``{"processingTime": "1 minute"}`` runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.agg import MONEY
from eventlens.functions.schema import EVENT_COLUMNS
from eventlens.operators.enrich import country_from_ip, enrich_with_products
from eventlens.operators.ingest import COUNT_SCHEMA, computed_once, parse_messages, readable_text
from eventlens.operators.quality import violations
from eventlens.functions.time import seconds_between

CATCH_UP = {"availableNow": True}
CHAINING = "spark.sql.streaming.statefulOperator.allowMultiple"
COMPACTION = "spark.sql.streaming.stateStore.rocksdb.compactOnCommit"


def parsed_stream(messages: DataFrame, keep=("msg_partition", "msg_offset"), schema=None) -> DataFrame:
    """Messages parsed to the event layout, stamped with the micro-batch start time."""
    if schema is None:
        return parse_messages(messages, now=None, keep=tuple(keep))
    return parse_messages(messages, now=None, keep=tuple(keep), schema=schema)


def bound_lateness(events: DataFrame, delay: str = "2 minutes", event_time: str = "event_timestamp") -> DataFrame:
    """Event-time watermark: aggregates after it drop late rows and evict closed state."""
    return events.withWatermark(event_time, delay)


def stream_alerts(flags: DataFrame, detector: str, keys: tuple[str, ...] = ("metric", "segment"),
                  delay: str = "1 day") -> DataFrame:
    """Flags as alert rows with a stable id, each id emitted once within the watermark.

    Redelivered or rescored flags of the same detector, series and hour share
    the id and are dropped by ``dropDuplicatesWithinWatermark``.
    """
    from eventlens.operators.series import alert_id

    keyed = flags.select(
        alert_id(F.lit(detector), [F.col(k) for k in keys], F.col("bucket")).alias("alert_id"),
        F.lit(detector).alias("detector"), *keys, "bucket", "value",
    )
    return keyed.withWatermark("bucket", delay).dropDuplicatesWithinWatermark(["alert_id"])


def windowed_counts(events: DataFrame, size: str = "1 minute", delay: str = "2 minutes",
                    key: str = "event_type") -> DataFrame:
    """Rows per tumbling event-time window and ``key`` under a lateness bound.

    The watermark lets Spark drop rows whose window already closed and evict
    finished windows from state, so state stays bounded.
    """
    return (
        bound_lateness(events, delay)
        .groupBy(F.window("event_timestamp", size).alias("w"), key)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "event_count")
    )


def purchase_volume_stream(events: DataFrame, size: str = "1 hour", delay: str = "2 minutes") -> DataFrame:
    """Hourly purchases, units and revenue per currency, under a lateness bound."""
    return (
        events.where(F.col("event_type") == "purchase")
        .withWatermark("event_timestamp", delay)
        .groupBy(F.window("event_timestamp", size).alias("w"), "currency")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("quantity").alias("_units"),
            F.sum(F.col("total_amount").try_cast(MONEY)).alias("_revenue"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "currency", "purchases",
            F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.col("_revenue"), F.lit(0)).try_cast(MONEY).alias("revenue"),
        )
    )


def gap_session_stream(events: DataFrame, gap: str = "30 minutes", delay: str = "2 minutes") -> DataFrame:
    """Per-user inactivity-gap sessions, emitted once each closes (append mode).

    Duration is last event minus first; the session window's end adds the
    gap and is not used for it.
    """
    sessions = (
        events.where(F.col("user_id").isNotNull())
        .withWatermark("event_timestamp", delay)
        .groupBy("user_id", F.session_window("event_timestamp", gap).alias("s"))
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    return sessions.select(
        "user_id", "session_start", "session_end",
        seconds_between("session_start", "session_end").alias("duration_seconds"), "events",
    )


def first_copies(events: DataFrame) -> DataFrame:
    """Of the copies of an event id in one micro-batch, the one ingested first.

    All copies come to one task, which holds its share of the micro-batch.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        keys = pa.table({"id": rows["event_id"], "at": rows["processing_timestamp"], "row": np.arange(len(rows))})
        kept = keys.sort_by([("at", "ascending"), ("row", "ascending")]).group_by("id", use_threads=False).aggregate([("row", "first")])
        yield from rows.take(kept["row_first"].combine_chunks()).to_batches()

    return events.repartition("event_id").mapInArrow(first, events.schema)


def dedupe_stream(events: DataFrame, within: str | None = None) -> DataFrame:
    """Each event id once, as first ingested; ids are kept in state across restarts.

    By default ids are remembered for the whole stream (RocksDB keeps that
    state on disk). With ``within`` (say ``"3 days"``) an id is remembered
    only until the event-time watermark passes it by that much, which bounds
    the state when redeliveries are known to arrive within that time.
    """
    ids = first_copies(events.where(F.col("event_id").isNotNull()))
    if within is None:
        return ids.dropDuplicates(["event_id"])
    return ids.withWatermark("event_timestamp", within).dropDuplicatesWithinWatermark(["event_id"])


def enrich_stream(parsed: DataFrame, products: DataFrame, ranges: DataFrame) -> DataFrame:
    """Stream-static joins: catalog category and address country for each message."""
    with_product = enrich_with_products(parsed, products.select("product_id", "title", "category", "brand",
                                                                "list_price", "currency", "is_active"))
    located = country_from_ip(with_product, ranges)
    return located.select("msg_partition", "msg_offset", "event_id", "product_id", "event_type",
                          "product_category", "ip_range_id", "ip_country")


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None, name: str | None = None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or CATCH_UP))


def _start(writer, spark, path: str | None = None, chained: bool = False, compact: bool = False) -> StreamingQuery:
    """Start a query that judges late rows by the watermark of all earlier micro-batches.

    While stateful operators may be chained, Spark drops late rows by the
    watermark before that one, a micro-batch too late. The query keeps the
    setting that it starts with, also across restarts.
    """
    settings = {CHAINING: str(chained).lower()} | ({COMPACTION: "true"} if compact else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def append_to_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    format: str = "parquet", partition_by: list[str] | None = None,
                    chained: bool = False, compact: bool = False) -> StreamingQuery:
    """Append every row to a table; the file sink's log makes it exactly once.

    Set ``chained`` for a query with more than one stateful operator, and
    ``compact`` for session windows: looking up a user's open sessions in
    RocksDB otherwise passes over all closed ones that were removed behind them.
    """
    w = _writer(df, checkpoint, "append", trigger).format(format)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(w, df.sparkSession, path, chained, compact)


def log_updates(agg: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregate in update mode and log every emitted row with its batch id.

    Each batch overwrites only its own ``batch_id`` partition, so a retried
    batch replaces what it wrote before. The latest row per key is the
    current total; earlier rows are superseded, never summed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    return _start(_writer(agg, checkpoint, "update", trigger).foreachBatch(write), agg.sparkSession)


def start_batches(stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None,
                  mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch and its number to ``update``, which must bear being repeated after a failure."""
    return _start(_writer(stream, checkpoint, mode, trigger).foreachBatch(update), stream.sparkSession)


def publish_stream(events: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of events as keyless JSON messages with the publisher's settings."""
    from eventlens.operators.ingest import encode_events
    from eventlens.sources.sinks import kafka_options

    messages = encode_events(events).select(F.lit(None).cast("binary").alias("key"), "value")
    return (_writer(messages, checkpoint, "append", trigger).format("kafka")
            .options(**kafka_options(bootstrap_servers, topic)).start())


def print_updates(agg: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The live console view: changed rows each trigger, cells untruncated."""
    writer = _writer(agg, checkpoint, "update", trigger or {"processingTime": "1 minute"})
    return _start(writer.format("console").option("truncate", "false"), agg.sparkSession)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row per key of an update log."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def await_all(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query ends; if any fails, stop the others and raise.

    All queries are watched at once, so a failure is noticed even while
    another query runs continuously.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if not q.isActive:
                    error = q.exception()
                    if error is not None:
                        raise RuntimeError(f"streaming query {q.name or q.id} failed: {error}")
                    pending.remove(q)
            if pending:
                try:
                    pending[0].awaitTermination(poll_seconds)
                except Exception:
                    continue
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_ingest_pipeline(messages: DataFrame, table_path: str, checkpoint_root: str, counts_path: str,
                        trigger: dict | None = None, format: str = "parquet") -> None:
    """The main job: append parsed events to the table and keep live minute counts.

    Two queries share the parsed stream: the table append (every row, the
    malformed ones included) and the watermarked per-minute count in update
    mode. Each has its own checkpoint; a failure of either fails the job.
    """
    parsed = parsed_stream(messages)
    ingest = append_to_table(parsed.select(*EVENT_COLUMNS), table_path, f"{checkpoint_root}/ingest",
                             trigger, format)
    # The count query reads the topic on its own; it parses only the two
    # fields it needs.
    narrow = parsed_stream(messages, keep=(), schema=COUNT_SCHEMA)
    counts = log_updates(windowed_counts(narrow), counts_path, f"{checkpoint_root}/minute-counts", trigger)
    await_all([ingest, counts])


def run_ingest(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
               format: str = "parquet") -> None:
    """Append parsed events to the table; rerun on the same checkpoint to resume."""
    q = append_to_table(parsed_stream(messages).select(*EVENT_COLUMNS), table_path, checkpoint, trigger, format)
    await_all([q])


def run_ingest_with_quarantine(messages: DataFrame, table_path: str, quarantine_path: str,
                               checkpoint_root: str, trigger: dict | None = None) -> None:
    """Valid events to the event table, invalid messages with reasons to a quarantine table.

    The split is a deterministic function of each message, and each table is
    written by its own exactly-once file sink, so every message lands in
    exactly one table across restarts.
    """
    parsed = parsed_stream(messages.withColumn("_text", readable_text("value")),
                           keep=("msg_partition", "msg_offset", "_text"))
    judged = computed_once(parsed).withColumn("violations", violations())
    good = judged.where(F.size("violations") == 0).select(*EVENT_COLUMNS)
    bad = judged.where(F.size("violations") > 0).select(
        "msg_partition", "msg_offset", F.col("_text").alias("raw_text"), "violations")
    q1 = append_to_table(good, table_path, f"{checkpoint_root}/valid", trigger)
    q2 = append_to_table(bad, quarantine_path, f"{checkpoint_root}/quarantine", trigger)
    await_all([q1, q2])
