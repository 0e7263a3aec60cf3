"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every id in the links (``a``, ``b``); the smallest id names a component.

    Every round gives each id the smallest label among its neighbours and then
    follows labels one step, so even long chains need few rounds. Each round's
    labels are written to the shared folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = staged(both, "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.id == near.a, "left").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        found = staged(lower.join(above, "component").select("id", "before", F.least("component", "next").alias("component")), "labels")
        labels = found.select("id", "component")
        if found.filter("component < before").isEmpty():
            return labels
