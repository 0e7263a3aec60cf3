"""Address parsing, the range join against brute force, and catalog joins."""

from __future__ import annotations

import ipaddress

from pyspark.sql import functions as F

from eventlens.functions.net import ipv4_to_long
from eventlens.operators.enrich import (
    block_size, country_from_ip, enrich_with_products, numbered_ranges, range_blocks, unmatched_product_report,
)
from eventlens.sources.tables import read_table
from tests.rows import event, frame, ts


def test_ipv4_parsing(spark):
    cases = {"10.0.0.1": 167772161, " 10.0.0.1\t": 167772161, "255.255.255.255": 4294967295,
             "256.0.0.1": None, "10.20.30": None, "::ffff:10.4.5.6": None, "10.0.0.1, 10.0.0.2": None,
             "unknown": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "ip string")
    got = {r["ip"]: r["n"] for r in df.select("ip", ipv4_to_long("ip").alias("n")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_range_join_matches_brute_force(spark, sf001):
    events = read_table(spark, sf001, "product_events")
    ranges = read_table(spark, sf001, "ip_ranges")
    out = country_from_ip(events, ranges)
    assert out.count() == events.count()
    parsed = [(r["range_id"], int(ipaddress.IPv4Address(r["first_ip"].strip())),
               int(ipaddress.IPv4Address(r["last_ip"].strip())), r["country"]) for r in ranges.collect()]
    parsed.sort(key=lambda r: r[1])
    import bisect
    starts = [r[1] for r in parsed]

    def lookup(ip):
        try:
            text = ip.strip()
            parts = text.split(".")
            if len(parts) != 4 or not all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts):
                return None
            n = int(ipaddress.IPv4Address(".".join(str(int(p)) for p in parts)))
        except (AttributeError, ValueError):
            return None
        i = bisect.bisect_right(starts, n) - 1
        return parsed[i][0] if i >= 0 and parsed[i][2] >= n else None

    sample = out.select("ip_address", "ip_range_id").collect()
    assert all(lookup(r["ip_address"]) == r["ip_range_id"] for r in sample)


def test_products_join_keeps_every_event(spark):
    rows = [event("e1", "u", "s", "prod_1", "product_view", ts(1, 0)),
            event("e2", "u", "s", " PROD_1", "product_view", ts(1, 0)),
            event("e3", "u", "s", None, "product_view", ts(1, 0)),
            event("e1", "u", "s", "prod_1", "product_view", ts(1, 0))]
    products = spark.createDataFrame(
        [("prod_1", "T", "Cat", "B", 9.5, "USD", True, None)],
        "product_id string, title string, category string, brand string, list_price double, currency string, "
        "is_active boolean, updated_at timestamp")
    out = enrich_with_products(frame(spark, rows), products)
    assert out.count() == 4
    assert out.where(F.col("product_title") == "T").count() == 2
    unmatched = unmatched_product_report(frame(spark, rows), products).collect()
    assert [(r["product_id"], r["near_match"]) for r in unmatched] == [(" PROD_1", "prod_1")]


def test_range_join_shuffle_path_matches_broadcast(spark, sf001, monkeypatch):
    from eventlens.operators import enrich as e
    events = read_table(spark, sf001, "product_events")
    ranges = read_table(spark, sf001, "ip_ranges")
    broadcast = sorted(repr(tuple(r)) for r in e.country_from_ip(events, ranges)
                       .select("event_id", "ip_address", "ip_range_id", "ip_country").collect())
    monkeypatch.setattr(e, "BLOCK_BROADCAST_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = e.country_from_ip(events, ranges)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        rows = sorted(repr(tuple(r)) for r in shuffled.select("event_id", "ip_address", "ip_range_id",
                                                              "ip_country").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in plan
    assert rows == broadcast


def test_many_ranges_are_joined_in_small_blocks(spark):
    ip = lambda n: str(ipaddress.IPv4Address(n))
    start = int(ipaddress.IPv4Address("10.7.0.0"))
    # 4,000 ranges in one /16 network, and one that reaches from its end into the next two.
    bounds = [(start + 16 * i, start + 16 * i + 9) for i in range(4000)] + [(start + 64500, start + 150000)]
    ranges = spark.createDataFrame([(i, ip(a), ip(b), "DE") for i, (a, b) in enumerate(bounds)],
                                   "range_id long, first_ip string, last_ip string, country string")
    numbered = numbered_ranges(ranges)
    blocks = range_blocks(numbered, block_size(numbered))
    assert blocks.groupBy("_block").count().agg(F.max("count")).first()[0] <= 17
    asked = [start - 1, start, start + 9, start + 10, start + 63993, start + 64499, start + 64500, start + 65536, start + 150000, start + 150001]
    events = frame(spark, [event(str(n), "u", "s", None, "product_view", ts(1, 0), ip_address=ip(n)) for n in asked])
    found = {int(row["event_id"]): row["ip_range_id"] for row in country_from_ip(events, ranges).collect()}
    assert found == {n: next((i for i, (a, b) in enumerate(bounds) if a <= n <= b), None) for n in asked}
