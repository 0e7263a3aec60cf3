"""Tables that are replaced as a whole, while their readers keep the old rows.

Each version is a folder of its own. It counts once Spark has marked the write
as complete, so a reader, or a job that starts again after a crash, never sees
half a version.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"version-(\d+)-[0-9a-f]+$")


class VersionedTable:
    """A table at ``path`` whose rows are those of its newest complete version.

    Of the versions that this object writes, the newest ``keep`` stay (None: all).
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = 2):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self._written: list[tuple[int, str]] = []

    def _files(self, path: str):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def versions(self) -> list[tuple[int, str]]:
        """Number and folder of every complete version, oldest first."""
        fs, folder = self._files(self.path)
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            match = _NAME.search(name)
            if match and fs.exists(self._files(f"{self.path}/{name}/_SUCCESS")[1]):
                found.append((int(match[1]), f"{self.path}/{name}"))
        return sorted(found)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one numbered below ``before``; None without any."""
        found = [folder for number, folder in self.versions() if before is None or number < before]
        return self.spark.read.parquet(found[-1]) if found else None

    def at(self, version: int) -> DataFrame | None:
        """The version of that number, if it is complete."""
        found = [folder for number, folder in self.versions() if number == version]
        return self.spark.read.parquet(found[-1]) if found else None

    def write(self, rows: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``rows`` as a new version and return them as stored.

        ``version`` defaults to the next number; a streaming job passes its
        micro-batch's, so that a repeated micro-batch starts from the same
        version as before. Versions that other runs wrote are never deleted.
        """
        if version is None:
            stored = self.versions()
            version = stored[-1][0] + 1 if stored else 0
        folder = f"{self.path}/version-{version:012d}-{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.parquet(folder)
        self._written.append((version, folder))
        while self.keep and len(self._written) > self.keep:
            fs, old = self._files(self._written.pop(0)[1])
            fs.delete(old, True)
        return self.spark.read.schema(rows.schema).parquet(folder)
