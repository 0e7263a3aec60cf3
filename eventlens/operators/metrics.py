"""Counts and dashboard metrics over the event table.

All aggregates are hash aggregates with map-side partial aggregation, so a
heavy user or product only adds to one partial buffer per task before the
shuffle. Time buckets are UTC and independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.agg import money_sum, ratio
from eventlens.functions.time import seconds_between, utc_day, utc_hour

VIEW, CLICK, CART, CHECKOUT, PURCHASE = (
    "product_view", "product_click", "add_to_cart", "checkout_start", "purchase",
)


def is_type(event_type: str) -> Column:
    """Exact match on the stored event type (case and spaces count)."""
    return F.col("event_type") == F.lit(event_type)


def type_counts() -> list[Column]:
    """One exact-type row count per known event type."""
    return [
        F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(CLICK)).alias("clicks"),
        F.count_if(is_type(CART)).alias("carts"),
        F.count_if(is_type(CHECKOUT)).alias("checkouts"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
    ]


def count_events(events: DataFrame) -> DataFrame:
    """Total rows in the event table, repeats and all-null rows included."""
    return events.agg(F.count(F.lit(1)).alias("events"))


def count_by_type(events: DataFrame) -> DataFrame:
    """Rows per stored event type; a null type is its own group."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def count_by_product(events: DataFrame) -> DataFrame:
    """Rows per product, in total and per known type."""
    return (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("events"), *type_counts())
    )


def minute_event_counts(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """Events per tumbling event-time window and type.

    The same expression serves a stream after a watermark. Windows are
    half-open and aligned to the epoch, so minutes and hours are UTC.
    """
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(F.window("event_timestamp", size).alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "event_count",
        )
    )


def summary_metrics() -> list[Column]:
    """The shop's key metrics for one group of events."""
    purchase = is_type(PURCHASE)
    return [
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
        *type_counts(),
        F.coalesce(F.sum(F.when(purchase, F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
        money_sum(F.when(purchase, F.col("total_amount"))).alias("revenue"),
        F.avg(F.when(is_type(VIEW), F.col("view_duration_seconds"))).alias("avg_view_seconds"),
    ]


def hourly_summary(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Key metrics per UTC hour of event time (and ``by`` columns)."""
    by = list(by or [])
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(utc_hour("event_timestamp").alias("hour"), *by)
        .agg(*summary_metrics())
    )


def daily_summary(events: DataFrame, by: list[str] | None = None, day: str = "day") -> DataFrame:
    """Key metrics per UTC day; distinct counts are per day, not sums of hours."""
    by = list(by or [])
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(utc_day("event_timestamp").alias(day), *by)
        .agg(*summary_metrics())
    )


def purchase_volume(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Purchases, units and revenue per UTC hour and currency."""
    by = ["currency"] if by is None else list(by)
    return (
        events.where(is_type(PURCHASE) & F.col("event_timestamp").isNotNull())
        .groupBy(utc_hour("event_timestamp").alias("hour"), *by)
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def add_to_cart_rate(events: DataFrame) -> DataFrame:
    """Cart events over view events per UTC hour; null with no views."""
    return (
        events.where(F.col("event_timestamp").isNotNull() & F.col("event_type").isin(VIEW, CART))
        .groupBy(utc_hour("event_timestamp").alias("hour"))
        .agg(F.count_if(is_type(VIEW)).alias("views"), F.count_if(is_type(CART)).alias("carts"))
        .withColumn("rate", ratio("carts", "views"))
    )


def top_k_per_group(counts: DataFrame, group: str, item: str, count: str, k: int,
                     spread: int = 1024) -> DataFrame:
    """The ``k`` items with the greatest ``count`` per ``group``, ties by item.

    Ranked in two rounds so no task holds a whole group: first within
    ``spread`` hash slices of each group, then among the at most
    ``spread * k`` survivors. The global top k always survive the first round.
    """
    order = [F.col(count).desc(), F.col(item).asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64(item), F.lit(spread)))
    first = (
        sliced.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        .where(F.col("rank") <= k)
    )


def top_products(events: DataFrame, event_types: tuple[str, ...] = (VIEW, CART, PURCHASE),
                 k: int = 10) -> DataFrame:
    """The ``k`` products with the most rows of each given type."""
    counts = (
        events.where(F.col("event_type").isin(*event_types) & F.col("product_id").isNotNull())
        .groupBy("event_type", "product_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return top_k_per_group(counts, "event_type", "product_id", "event_count", k).select(
        "event_type", F.col("rank").cast("int").alias("rank"), "product_id", "event_count"
    )


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """Sessions that viewed, carted and bought each product, and the rates.

    Distinct sessions are found by grouping on (product, type, session) first,
    which shuffles each pair once instead of expanding rows per distinct count.
    """
    pairs = (
        events.where(
            F.col("product_id").isNotNull()
            & F.col("session_id").isNotNull()
            & F.col("event_type").isin(VIEW, CART, PURCHASE)
        )
        .select("product_id", "event_type", "session_id")
        .distinct()
    )
    return (
        pairs.groupBy("product_id")
        .agg(
            F.count_if(is_type(VIEW)).alias("view_sessions"),
            F.count_if(is_type(CART)).alias("cart_sessions"),
            F.count_if(is_type(PURCHASE)).alias("purchase_sessions"),
        )
        .withColumn("cart_rate", ratio("cart_sessions", "view_sessions"))
        .withColumn("purchase_rate", ratio("purchase_sessions", "view_sessions"))
    )


def lateness_band(seconds: Column) -> Column:
    """Band name for a lateness in seconds: ahead below 0, on_time 0 to 120, ..."""
    return (
        F.when(seconds < 0, "ahead")
        .when(seconds <= 120, "on_time")
        .when(seconds <= 3600, "minutes")
        .when(seconds <= 86400, "hours")
        .otherwise("days")
    )


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """Rows per event date and lateness band, with the worst lateness seen."""
    late = seconds_between("event_timestamp", "processing_timestamp")
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .select(utc_day("event_timestamp").alias("event_date"), late.alias("lateness"))
        .groupBy("event_date", lateness_band(F.col("lateness")).alias("band"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("lateness").alias("max_seconds"))
    )


def preview_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by event time, then id, then ingest time (nulls last).

    Planned as a per-partition top-n and a merge of ``n`` rows per task.
    """
    return events.orderBy(
        F.col("event_timestamp").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("processing_timestamp").asc_nulls_last(),
    ).limit(n)



def table_profile(table: DataFrame) -> DataFrame:
    """One row per column: place, name, type, rows, null rows and distinct values.

    Each column is first reduced to its distinct values with their counts, so
    exact distinct counts need no wide intermediate rows.
    """
    kinds = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema, 1)]
    cells = F.array(*(F.struct(F.lit(i).alias("position"), _cell(name, kind).alias("value")) for i, name, kind in kinds))
    values = table.select(F.explode(cells).alias("cell")).groupBy("cell.position", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )
    names = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type")) for i, name, kind in kinds))
    listed = table.sparkSession.range(1).select(F.inline(names))
    found = listed.join(counts, "position", "left")
    return found.select("position", "column_name", "data_type", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_rows", "distinct_values")))


def _cell(name: str, kind: str) -> Column:
    """A value as text that is equal exactly where values are equal; -0.0 counts as 0.0."""
    if kind in ("double", "float"):
        return (F.col(name) + F.lit(0.0)).cast("string")
    return F.unix_micros(name).cast("string") if kind == "timestamp" else F.col(name).cast("string")


def weekly_retention(events: DataFrame) -> DataFrame:
    """Users of each weekly cohort who are active so many weeks after their first.

    Weeks start on Monday, in UTC. Every cohort has a row for each week up to
    the last one of the table, also where nobody came back.
    """
    day = utc_day("event_timestamp")
    week = F.date_sub(day, F.weekday(day))
    seen = events.where("user_id is not null and event_timestamp is not null").select("user_id", week.alias("week")).distinct()
    users = seen.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    since = F.explode("weeks").alias("week")
    active = users.select("cohort_week", since).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # The counts have a row per pair of weeks, so few that one window can span them.
    last = F.max("week").over(Window.partitionBy())
    cohorts = active.withColumn("last", last).where("week = cohort_week")
    steps = F.explode(F.sequence(F.lit(0), F.floor(F.datediff("last", "cohort_week") / 7).cast("int"))).alias("weeks_since")
    grid = cohorts.select("cohort_week", F.col("active_users").alias("cohort_users"), steps)
    active = active.select("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "active_users")
    found = grid.join(active, ["cohort_week", "weeks_since"], "left").withColumn("active_users", F.coalesce("active_users", F.lit(0)))
    return found.select("cohort_week", "weeks_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
