"""URL filtering by rules and by the reputation of hosts.

Rules decide the pages they fit. What they say about a host's pages is also
evidence about its other pages: each host's blocked share is estimated with a
beta-binomial model whose prior comes from its registered domain, whose prior
comes from the suffix, whose prior comes from all pages. A host with few pages
thus leans on its neighbours, and one with many speaks for itself. Pages that
no rule fits are evidence of nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import staged
from eventlens.sources.tables import read_table

# (verdict, host, path); a rule fits the host and its subdomains.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# A page is blocked if its host's blocked share lies above this share, with
# the given number of standard deviations to spare.
BLOCKED_SHARE = 0.5
DEVIATIONS = 1.64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty for null or without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url")))
    rest = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (host == rule_host) | host.endswith("." + rule_host)
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits & path.startswith(rule_path), named).otherwise(found)
    return found


def _strength(groups: DataFrame, parent: str) -> float:
    """Pages that a prior is worth, from how far shares spread around their parent's.

    Method of moments: the spread beyond what chance gives groups of that size.
    """
    p = F.col(parent)
    excess = F.sum((F.col("blocked") - F.col("n") * p) ** 2 - F.col("n") * p * (1 - p))
    chance = F.sum(F.col("n") * (F.col("n") - 1) * p * (1 - p))
    row = groups.agg(excess.alias("excess"), chance.alias("chance")).first()
    if not row["chance"] or row["excess"] <= 0:
        return 1000.0
    return float(min(1000.0, max(1.0, row["chance"] / row["excess"] - 1)))


def host_reputation(pages: DataFrame) -> DataFrame:
    """Blocked share of each host: posterior ``mean`` and its lower bound ``least``.

    ``pages`` has ``host`` and the boolean ``blocked``, null where nothing is
    known; hosts with such pages only take what holds for their domain. A
    registered domain is the last two labels of a host, a suffix the last.
    """
    hosts = pages.groupBy("host").agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("blocked"))
    hosts = staged(
        hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)),
        "hosts",
    )
    total = hosts.agg(F.try_divide(F.sum("blocked"), F.sum("n"))).first()[0] or 0.0
    # What is known of other suffixes alone must not block a page.
    prior = F.lit(min(BLOCKED_SHARE, max(0.01, total)))
    known, above = None, "all_pages"
    for level in ("suffix", "domain", "host"):
        keys = {"suffix": ["suffix"], "domain": ["suffix", "domain"], "host": ["suffix", "domain", "host"]}[level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        groups = groups.withColumn(above, prior) if known is None else groups.join(known, keys[:-1])
        weight = F.lit(_strength(groups, above))
        alpha = weight * F.col(above) + F.col("blocked")
        size = weight + F.col("n")
        known = staged(groups.select(*keys, (alpha / size).alias(f"{level}_share"), size.alias("size")), f"{level}-reputation")
        if level != "host":
            known = known.drop("size")
        above = f"{level}_share"
    deviation = F.sqrt(F.col("host_share") * (1 - F.col("host_share")) / (F.col("size") + 1))
    return known.select("host", F.col("host_share").alias("mean"), (F.col("host_share") - DEVIATIONS * deviation).alias("least"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    Pages that no rule fits are blocked if their host's blocked share is high
    beyond doubt. Pages without a host share the reputation of the empty host.
    """
    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = named.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    ruled = ruled.select("page_id", "host", "path", "found.rule", "found.verdict")
    reputation = host_reputation(ruled.select("host", (F.col("verdict") == "block").alias("blocked")))
    suspect = reputation.filter(F.col("least") > BLOCKED_SHARE).select("host", F.lit("block").alias("by_host"))
    judged = ruled.join(staged(suspect, "suspect-hosts"), "host", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict"))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
