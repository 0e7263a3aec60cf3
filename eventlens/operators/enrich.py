"""Enrichment from dimension tables: the product catalog and IPv4 ranges.

Dimensions are broadcast only after their row count is checked against a
bound; above it the join falls back to a shuffle join, where adaptive
execution splits the partitions of heavy products or address blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.agg import money_sum
from eventlens.functions.net import ipv4_to_long
from eventlens.functions.time import utc_day
from eventlens.operators.metrics import PURCHASE, is_type

# Largest dimension, in rows, that is shipped whole to every task. Catalog
# rows carry titles and are wide; range blocks are five narrow columns.
BROADCAST_ROW_LIMIT = 2_000_000
PRODUCT_BROADCAST_ROWS = 300_000
BLOCK_BROADCAST_ROWS = 1_000_000
# Spread of the keys given to unparseable addresses on the shuffle path.
NULL_KEY_SPREAD = 4096
# Addresses per block of the range join: from one /24 network to one /16 network.
BLOCK_SIZES = [256, 1024, 4096, 16384, 65536]

PRODUCT_ATTRIBUTES = ["title", "category", "brand", "list_price", "currency", "is_active"]


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its checked size allows it."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def _trim(c):
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def product_dimension(products: DataFrame) -> DataFrame:
    """Catalog attributes renamed ``product_*``, keyed by the exact product id."""
    return products.select(
        F.col("product_id").alias("_pid"),
        *[F.col(c).alias(f"product_{c}") for c in PRODUCT_ATTRIBUTES],
    )


def enrich_with_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every event with its catalog attributes; unknown products get nulls."""
    dim = maybe_broadcast(product_dimension(products), PRODUCT_BROADCAST_ROWS)
    joined = events.join(dim, events["product_id"] == dim["_pid"], "left")
    return joined.drop("_pid")


def numbered_ranges(ranges: DataFrame) -> DataFrame:
    """Valid address ranges with the numeric values of their ends."""
    ends = F.struct(ipv4_to_long("first_ip").alias("_lo"), ipv4_to_long("last_ip").alias("_hi"))
    # As one row to unpack, addresses are parsed once, not again in every filter on them.
    return ranges.select(
        F.col("range_id").alias("ip_range_id"), F.col("country").alias("ip_country"), F.inline(F.array(ends)),
    ).where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi")))


def _block_of(address: str, size: int) -> Column:
    return (F.col(address) / size).cast("long")


def block_size(numbered: DataFrame) -> int:
    """The smallest block size at which ranges touch few blocks: at most four each and 65,536 more.

    The more ranges share the address space, the smaller the blocks, so that an
    address is compared with few ranges however many there are. Disjoint ranges
    never touch more than that in the largest blocks.
    """
    entries = [F.sum(_block_of("_hi", size) - _block_of("_lo", size) + 1) for size in BLOCK_SIZES[:-1]]
    n, *touched = numbered.agg(F.count(F.lit(1)), *entries).first()
    return next((size for size, found in zip(BLOCK_SIZES, touched) if (found or 0) <= 4 * n + 65536), BLOCK_SIZES[-1])


def range_blocks(numbered: DataFrame, size: int) -> DataFrame:
    """Address ranges cut into the blocks of ``size`` addresses that they touch."""
    return numbered.withColumn("_block", F.explode(F.sequence(_block_of("_lo", size), _block_of("_hi", size))))


def country_from_ip(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every event with the range id and country its IPv4 address falls in.

    A range join made an equi-join: both sides are keyed by block of addresses,
    and the between-test runs as the join condition. Ranges are disjoint, so
    each event matches at most one range and the row count is kept.
    """
    numbered = numbered_ranges(ranges)
    size = block_size(numbered)
    blocks = maybe_broadcast(range_blocks(numbered, size), BLOCK_BROADCAST_ROWS)
    # Addresses that do not parse never match; on the shuffle path they get
    # distinct negative keys so they spread over tasks instead of all
    # landing in the one partition of the null key.
    spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in events.columns[:2]]), F.lit(NULL_KEY_SPREAD))
    # Exploding one value keeps Spark from parsing the address again in every filter on it.
    ev = events.select("*", F.explode(F.array(ipv4_to_long("ip_address"))).alias("_ip"))
    ev = ev.withColumn("_eblock", F.coalesce(_block_of("_ip", size), spread))
    cond = (ev["_eblock"] == blocks["_block"]) & ev["_ip"].between(blocks["_lo"], blocks["_hi"])
    joined = ev.join(blocks, cond, "left")
    return joined.select(*events.columns, "ip_range_id", "ip_country")


def ip_country_mismatch(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per mapped country: rows, rows whose reported country differs, and the rate."""
    located = country_from_ip(events.select("ip_address", "country"), ranges)
    reported = F.upper(_trim("country"))
    differs = reported.isNull() | (reported != F.col("ip_country"))
    return (
        located.where(F.col("ip_country").isNotNull())
        .groupBy("ip_country")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(differs).alias("mismatched"))
        .withColumn("mismatch_rate", F.round(F.col("mismatched") / F.col("events"), 6))
    )


def daily_summary_by_ip_country(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Daily rows, users, purchases and revenue per country of the event address."""
    timed = events.where(F.col("event_timestamp").isNotNull()).select(
        "ip_address", "event_timestamp", "user_id", "event_type", "total_amount"
    )
    located = country_from_ip(timed, ranges)
    return located.groupBy(utc_day("event_timestamp").alias("day"), "ip_country").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        money_sum(F.when(is_type(PURCHASE), F.col("total_amount"))).alias("revenue"),
    )


def category_revenue_daily(events: DataFrame, products: DataFrame) -> DataFrame:
    """Daily purchases, units and revenue per catalog category and currency."""
    purchases = events.where(is_type(PURCHASE) & F.col("event_timestamp").isNotNull()).select(
        "product_id", "event_timestamp", "currency", "quantity", "total_amount"
    )
    enriched = enrich_with_products(purchases, products.select("product_id", "category", *[
        c for c in PRODUCT_ATTRIBUTES if c != "category"]))
    return enriched.groupBy(
        utc_day("event_timestamp").alias("day"),
        F.lower(_trim("product_category")).alias("category"),
        "currency",
    ).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("total_amount", zero_when_empty=False).alias("revenue"),
    )


def unmatched_product_report(events: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids missing from the catalog, with a near match differing in case or spaces."""
    catalog_ids = products.select(F.col("product_id").alias("_pid"))
    unmatched = (
        events.where(F.col("product_id").isNotNull())
        .join(maybe_broadcast(catalog_ids), F.col("product_id") == F.col("_pid"), "left_anti")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    normal = catalog_ids.groupBy(F.lower(_trim("_pid")).alias("_norm")).agg(F.min("_pid").alias("near_match"))
    return unmatched.join(normal, F.lower(_trim("product_id")) == F.col("_norm"), "left").select(
        "product_id", "events", "first_seen", "last_seen", "near_match"
    )
