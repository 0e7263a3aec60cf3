"""Shared steps of the corpus operators: stored intermediate tables and text maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.bytetext import Texts, text_slices
from eventlens.session import new_work_dir, ship_package

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared working folder and read it back.

    Later steps then read files instead of computing the table again, also
    after an executor is lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and keep their batches small.

    Text rows are large, so batches of the default 10,000 rows would hold much
    of an executor's memory. A lower limit of the session stays.
    """
    ship_package(spark)
    if int(spark.conf.get(BATCH_ROWS_SETTING)) not in range(1, BATCH_ROWS + 1):
        spark.conf.set(BATCH_ROWS_SETTING, BATCH_ROWS)


def map_texts(
    df: DataFrame,
    text: str,
    fields: list[T.StructField],
    start_task: Callable[[], Callable[[Texts], list[pa.Array]]],
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed from a text column, a slice of rows at a time.

    ``start_task`` runs once per task and returns the function that maps a
    slice to one array per field. Other columns stay; one that has the name of
    a new field is replaced. A null text reads as empty.
    """
    prepare_workers(df.sparkSession)
    new = {field.name for field in fields}
    kept = [i for i, c in enumerate(df.columns) if c not in new and (keep_text or c != text)]
    at = df.columns.index(text)
    schema = T.StructType([df.schema[i] for i in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start_task()
        for batch in batches:
            for texts in text_slices(batch.column(at)):
                part = batch.slice(texts.first_row, len(texts))
                columns = [part.column(i) for i in kept] + compute(texts)
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(run, schema)


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those with the smallest hash of ``key``.

    The same rows whatever the partitioning; only hashes are sorted, never the
    other columns.
    """
    order = F.xxhash64(F.col(key).cast("string"))
    smallest = df.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.filter(order <= F.lit(smallest)).limit(rows)
