"""Every job that states its result in SQL matches that SQL run in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same

MODULES = ["metrics", "sessions", "quality", "enrich", "series", "tables"]


def _cases():
    for name in MODULES:
        mod = importlib.import_module(f"eventlens.plans.{name}")
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            job = getattr(mod, attr[:-4].lower(), None)
            if job is None or getattr(job, "__module__", None) != mod.__name__:
                continue
            yield pytest.param(job, getattr(mod, attr), id=attr[:-4].lower())


@pytest.mark.parametrize("job,sql", list(_cases()))
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [c for c in _cases() if c.id in {
    "minute_event_counts", "daily_summary", "validate_events", "parse_event_messages", "country_from_ip",
    "conversion_funnel_by_session", "gap_sessions", "zscore_anomalies", "iqr_anomalies", "dedupe_events",
}])
def test_job_matches_sql_on_smallest_tables(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)
