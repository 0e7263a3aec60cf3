"""Batch sinks: idempotent appends and date-partition overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.time import utc_day
from eventlens.sources.versions import VersionedTable


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new_rows(rows: DataFrame, path: str, key: str, format: str = "parquet") -> DataFrame:
    """Append rows whose ``key`` the table at ``path`` does not hold yet.

    Rerunning with the same input adds nothing, so downstream notification
    fires once per key. Returns the whole table as read back.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates([key])
    if exists(spark, path):
        existing = spark.read.format(format).load(path).select(key)
        fresh = fresh.join(existing, key, "left_anti")
    fresh.write.mode("append").format(format).save(path)
    return spark.read.format(format).load(path)


def overwrite_partitions(rows: DataFrame, path: str, partition_col: str, format: str = "parquet") -> None:
    """Replace only the partitions present in ``rows``; others stay untouched."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(format)
        .save(path)
    )


def replace_partitions(rows: DataFrame, path: str, partition_col: str, values: list, format: str = "parquet") -> None:
    """Make the partitions of ``values`` hold exactly ``rows``; others stay untouched.

    A dynamic overwrite leaves a partition alone that has no new row, so those
    that lost all their rows are overwritten one by one with none.
    """
    filled = {value for (value,) in rows.select(partition_col).distinct().collect()}
    overwrite_partitions(rows, path, partition_col, format)
    for value in sorted(set(values) - filled):
        folder = f"{path}/{partition_col}={value}"
        if exists(rows.sparkSession, folder):
            rows.drop(partition_col).limit(0).write.mode("overwrite").format(format).save(folder)


def compact_events(events: DataFrame, path: str) -> DataFrame:
    """Rewrite an event table, of however many small files, partitioned by UTC event date.

    Every row stays as it is and as often as it is stored. Large dates are
    split over tasks and small ones share them, so a date gets few files, each
    of a useful size. ``path`` holds versions of the compacted table: readers
    keep the last one until the new one is complete. ``events`` may be that
    version.
    """
    dated = events.withColumn("event_date", utc_day("event_timestamp"))
    table = VersionedTable(events.sparkSession, path)
    return table.write(dated.hint("rebalance", "event_date"), partition_by=["event_date"]).select(*dated.columns)


# Producer settings of the event publisher: every replica acknowledges, five
# retries, 100 ms linger, 16,384-byte batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "100",
    "kafka.batch.size": "16384",
}


def kafka_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Writer options for publishing to ``topic`` with the publisher's settings."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **PRODUCER_OPTIONS}


def publish_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``(key, value)`` rows to a Kafka topic (batch); needs the Kafka connector."""
    messages.write.format("kafka").options(**kafka_options(bootstrap_servers, topic)).save()


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as UTF-8 text files, one line per row."""
    lines.write.mode("errorifexists").text(path)
