"""Catalog and address-range enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import enrich as e
from eventlens.operators import prices
from eventlens.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def enrich_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its catalog attributes."""
    return e.enrich_with_products(_t(spark, tables_dir, "product_events"), _t(spark, tables_dir, "products"))


ENRICH_WITH_PRODUCTS_SQL = """
SELECT e.*, p.title AS product_title, p.category AS product_category, p.brand AS product_brand,
       p.list_price AS product_list_price, p.currency AS product_currency, p.is_active AS product_is_active
FROM product_events e LEFT JOIN products p ON e.product_id = p.product_id
"""


def country_from_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with the address range and country of its IPv4 address."""
    return e.country_from_ip(_t(spark, tables_dir, "product_events"), _t(spark, tables_dir, "ip_ranges"))


# Numeric value of a dotted IPv4 address, or null when it is not one.
def _ip_number(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    parts = [f"TRY_CAST(split_part({t}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = f"regexp_full_match({t}, '\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}')"
    in_range = " AND ".join(f"{p} <= 255" for p in parts)
    value = f"{parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]}"
    return f"CASE WHEN {ok} AND {in_range} THEN {value} END"


_LOCATED_SQL = f"""
WITH r AS (
  SELECT range_id, country, {_ip_number('first_ip')} AS lo, {_ip_number('last_ip')} AS hi FROM ip_ranges
), e AS (
  SELECT *, {_ip_number('ip_address')} AS ip FROM product_events
), located AS (
  SELECT e.* EXCLUDE (ip), r.range_id AS ip_range_id, r.country AS ip_country
  FROM e LEFT JOIN r ON e.ip BETWEEN r.lo AND r.hi
)
"""

COUNTRY_FROM_IP_SQL = _LOCATED_SQL + "SELECT * FROM located"


def ip_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped country, how often the reported country disagrees."""
    return e.ip_country_mismatch(_t(spark, tables_dir, "product_events"), _t(spark, tables_dir, "ip_ranges"))


IP_COUNTRY_MISMATCH_SQL = _LOCATED_SQL + """
SELECT ip_country, count(*) AS events, count(*) FILTER (WHERE c IS NULL OR c <> ip_country) AS mismatched,
       round(CAST(count(*) FILTER (WHERE c IS NULL OR c <> ip_country) AS DOUBLE) / count(*), 6) AS mismatch_rate
FROM (SELECT ip_country, upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS c FROM located
      WHERE ip_country IS NOT NULL)
GROUP BY ip_country
"""


def daily_summary_by_ip_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity and revenue per country of the event address."""
    return e.daily_summary_by_ip_country(_t(spark, tables_dir, "product_events"), _t(spark, tables_dir, "ip_ranges"))


DAILY_SUMMARY_BY_IP_COUNTRY_SQL = _LOCATED_SQL + """
SELECT CAST(event_timestamp AS DATE) AS day, ip_country, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN CAST(total_amount AS DECIMAL(18, 2)) END), 0)
            AS DECIMAL(18, 2)) AS revenue
FROM located
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def category_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily purchases, units and revenue per catalog category and currency."""
    return e.category_revenue_daily(_t(spark, tables_dir, "product_events"), _t(spark, tables_dir, "products"))


CATEGORY_REVENUE_DAILY_SQL = """
SELECT CAST(e.event_timestamp AS DATE) AS day,
       lower(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')) AS category,
       e.currency,
       count(*) AS purchases,
       CAST(sum(e.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(e.total_amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
FROM product_events e LEFT JOIN products p ON e.product_id = p.product_id
WHERE e.event_type = 'purchase' AND e.event_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""


def unmatched_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event product ids missing from the catalog, with near matches."""
    return e.unmatched_product_report(_t(spark, tables_dir, "product_events"), _t(spark, tables_dir, "products"))


UNMATCHED_PRODUCT_REPORT_SQL = """
WITH u AS (
  SELECT product_id, count(*) AS events, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
  FROM product_events e
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id)
  GROUP BY product_id
), n AS (
  SELECT lower(regexp_replace(product_id, '^\\s+|\\s+$', '', 'g')) AS norm, min(product_id) AS near_match
  FROM products GROUP BY 1
)
SELECT u.product_id, u.events, u.first_seen, u.last_seen, n.near_match
FROM u LEFT JOIN n ON lower(regexp_replace(u.product_id, '^\\s+|\\s+$', '', 'g')) = n.norm
"""


def purchases_against_list_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, purchase totals over the list prices that held at the time of purchase."""
    return prices.purchases_against_list_price(_t(spark, tables_dir, "product_events"), _t(spark, tables_dir, "price_changes"))


PURCHASES_AGAINST_LIST_PRICE_SQL = """
WITH steps AS (SELECT product_id, valid_from, arg_max({'price': list_price, 'currency': currency}, change_id) AS p
               FROM price_changes GROUP BY ALL),
bought AS (SELECT e.*, s.p.price AS list_price,
                  coalesce(e.quantity IS NOT NULL AND e.total_amount IS NOT NULL AND s.p.price IS NOT NULL AND e.currency = s.p.currency, false) AS fits
           FROM (SELECT * FROM product_events WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL) e
           ASOF LEFT JOIN steps s ON e.product_id = s.product_id AND e.event_timestamp >= s.valid_from)
SELECT product_id, count(*) AS purchases, count(*) FILTER (fits) AS compared,
       coalesce(sum(total_amount) FILTER (fits), 0) AS revenue, coalesce(sum(quantity * list_price) FILTER (fits), 0) AS list_value,
       sum(total_amount) FILTER (fits) / nullif(sum(quantity * list_price) FILTER (fits), 0) AS price_ratio
FROM bought GROUP BY product_id
"""
