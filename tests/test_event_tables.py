"""Compacting the event table and importing other interactions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.functions.schema import EVENT_COLUMNS
from eventlens.operators.ingest import map_events
from eventlens.plans.tables import import_interactions
from eventlens.sources.sinks import compact_events
from eventlens.sources.tables import read_table


def files_by_date(path):
    version = max(os.listdir(path))
    return {folder: sum(f.endswith(".parquet") for f in os.listdir(f"{path}/{version}/{folder}"))
            for folder in os.listdir(f"{path}/{version}") if folder.startswith("event_date=")}


def test_compaction_keeps_every_row_in_few_files(spark, sf0001):
    events = read_table(spark, sf0001, "product_events")
    source, path = tempfile.mkdtemp(prefix="events-") + "/table", tempfile.mkdtemp(prefix="compact-") + "/table"
    events.repartition(40).write.parquet(source)
    rows = Counter(repr(tuple(row)) for row in events.collect())
    compacted = compact_events(spark.read.parquet(source), path)
    assert set(files_by_date(path).values()) == {1}
    again = compact_events(compacted.drop("event_date"), path)
    assert Counter(repr(tuple(row)[:-1]) for row in again.collect()) == rows
    assert len(os.listdir(path)) == 2  # the rows read before are still there


def test_interactions_take_the_event_layout(spark, sf0001):
    source = read_table(spark, sf0001, "events").collect()
    imported = import_interactions(spark, sf0001)
    assert imported.columns == EVENT_COLUMNS and imported.select("processing_timestamp").distinct().count() == 1
    found = {row["event_id"]: row for row in imported.withColumn("us", F.unix_micros("event_timestamp")).collect()}
    assert len(found) == len(source)
    for row in source:
        event, bought = found[str(row["event_id"])], row["event_type"] == "purchase"
        assert event["event_type"] == {"view": "product_view", "click": "product_click"}.get(row["event_type"], row["event_type"])
        assert event["user_id"] == str(row["user_id"]) and event["product_id"] == "prod_" + row["props"].split(":")[1].strip(" }")
        assert event["us"] == (row["ts"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert event["timestamp"] == row["ts"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert (event["total_amount"], event["currency"]) == ((row["value"], "USD") if bought else (None, None))
        assert event["session_id"] is None and event["quantity"] is None


def test_only_event_columns_can_be_mapped(spark):
    rows = spark.createDataFrame([(1, None)], "id long, kind string")
    with pytest.raises(ValueError, match="colour"):
        map_events(rows, {"colour": "kind"}, {})
    row = map_events(rows, {"event_id": "id", "event_type": "kind"}, {}).first()
    assert (row["event_id"], row["event_type"]) == ("1", None)
