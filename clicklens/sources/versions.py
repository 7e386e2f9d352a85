"""Tables whose parts are replaced without touching what readers see.

A table is a folder. New rows always go to new files below it; a small list then says which
folder holds each part, and putting that list in place by a rename makes the new version. A
job that is killed before leaves the table as it was, and readers of an older version can
finish. Two writers that start from the same version can't both end well: the second one
fails and may start again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clicklens.sources.storage import Storage


class VersionedTable:
    """A Parquet table in parts by the integer column ``part``."""

    def __init__(self, spark: SparkSession, path: str, part: str, schema: str):
        self.spark, self.path, self.part, self.schema = spark, path, part, schema
        self.storage = Storage(spark, path)

    def versions(self) -> list[int]:
        """The numbers of all versions, the present one last."""
        return [int(name[1:]) for name in self.storage.names(f"{self.path}/_versions") if name.startswith("v")]

    def _list(self, version: int) -> str:
        return f"{self.path}/_versions/v{version:012d}"

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each part; none if there is no table yet."""
        if version is None:
            version = (self.versions() or [0])[-1]
            if not version:
                return {}
        rows = self.spark.read.schema("part long, folder string").json(self._list(version)).collect()
        return {row["part"]: row["folder"] for row in rows}

    def read(self, parts: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
        """The rows of the table, or of some of its parts, as of a version."""
        folders = self.folders(version)
        wanted = folders if parts is None else [p for p in parts if p in folders]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folders[p]}" for p in wanted))

    def replace(self, rows: DataFrame, parts: Iterable[int] | None = None) -> int:
        """Make a version in which ``rows`` take the place of the given parts, or of all.

        ``rows`` also has the column that tells the part. Returns the version's number.
        """
        before = (self.versions() or [0])[-1]
        kept = {} if parts is None else self.folders()
        for part in parts or ():
            kept.pop(part, None)
        data = f"data-{uuid.uuid4().hex}"
        rows.write.partitionBy(self.part).parquet(f"{self.path}/{data}")
        made = [name for name in self.storage.names(f"{self.path}/{data}") if name.startswith(f"{self.part}=")]
        kept |= {int(name.split("=")[1]): f"{data}/{name}" for name in made}
        draft = f"{self.path}/{data}/_list"
        (self.spark.createDataFrame(sorted(kept.items()), "part long, folder string").coalesce(1)
         .write.json(draft))
        self.storage.make_folder(f"{self.path}/_versions")
        self.storage.move(draft, self._list(before + 1))
        return before + 1
