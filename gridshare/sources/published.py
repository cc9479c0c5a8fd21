"""Stored tables that change in one step.

Every write makes a new folder, its *build*, below the table's path.  A small
numbered file in ``_published`` then names, for each part of the table, the
build that holds it, and the last such file is the table.  It appears under its
name complete or not at all, so a job that fails or is killed, at whatever
point, leaves the rows that were there, and a reader never sees half a change.

Builds are never altered or removed: running readers keep their files, and
``version`` reads the table as it was.  Builds that no wanted version names can
be deleted by whoever keeps the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS = "_published"


class ConcurrentPublication(RuntimeError):
    """Another job published the table while this one was writing."""


class PublishedTable:
    """A Parquet table partitioned by ``parts``, then by ``within``.

    A *part* is one combination of values of the ``parts`` columns, as its
    folder is named (``season=2024/week=3``); publishing replaces whole parts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str,
                 parts: Sequence[str], within: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.parts, self.within = list(parts), list(within)
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.files = self.hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        place = self.hadoop.Path(folder)
        if not self.files.exists(place):
            return []
        return [status.getPath().getName() for status in self.files.listStatus(place)]

    def versions(self) -> list[int]:
        return sorted(int(name) for name in self._names(f"{self.path}/{VERSIONS}") if name.isdigit())

    def exists(self) -> bool:
        return bool(self.versions())

    def _contents(self, version: int | None = None) -> dict:
        """``builds``: per build, its number of ``parts`` and those still ``live``; and the ``note``."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return {"builds": {}, "note": None}
        stream = self.files.open(self.hadoop.Path(f"{self.path}/{VERSIONS}/{version}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def note(self):
        """What the last publication noted about itself."""
        return self._contents()["note"]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the last version, or of an earlier one."""
        folders = []
        for build, held in self._contents(version)["builds"].items():
            whole = len(held["live"]) == held["parts"]
            folders += [f"{self.path}/{build}"] if whole else [f"{self.path}/{build}/{part}" for part in held["live"]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
                .select(*[f"`{name}`" for name in self.schema.names]))

    def part(self, *values) -> str:
        """The part that holds rows with these values (None: NULL)."""
        return "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                        for name, value in zip(self.parts, values))

    def publish(self, rows: DataFrame, replaced: Sequence[str] | None = (), note=None) -> None:
        """Write ``rows`` and let them take the place of the parts they fall in.

        ``replaced`` names parts that go even if no row falls in them; None
        stands for all.  Each partition is written by few tasks, as many as its
        size needs.
        """
        last = max(self.versions(), default=0)
        builds = {} if replaced is None else self._contents()["builds"]
        build = f"build={uuid.uuid4().hex}"
        columns = [*self.parts, *self.within]
        (rows.select(*[f"`{name}`" for name in self.schema.names]).hint("rebalance", *columns)
         .write.partitionBy(*columns).parquet(f"{self.path}/{build}"))
        written = [""]
        for _ in self.parts:
            written = [f"{above}/{name}".lstrip("/") for above in written
                       for name in self._names(f"{self.path}/{build}/{above}") if "=" in name]
        gone = {*written, *(replaced or ())}
        kept = {name: {**held, "live": [part for part in held["live"] if part not in gone]}
                for name, held in builds.items()}
        kept[build] = {"parts": len(written), "live": written}
        self._announce(last + 1, {"builds": {name: held for name, held in kept.items() if held["live"]}, "note": note})

    def _announce(self, version: int, contents: dict) -> None:
        draft = self.hadoop.Path(f"{self.path}/{VERSIONS}/_{uuid.uuid4().hex}")
        stream = self.files.create(draft, False)
        stream.write(bytearray(json.dumps(contents).encode()))
        stream.close()
        final = self.hadoop.Path(f"{self.path}/{VERSIONS}/{version}")
        if self.files.exists(final) or not self.files.rename(draft, final):
            self.files.delete(draft, False)
            raise ConcurrentPublication(f"{self.path} has been published by another job; run again")
