"""A station is a catalog of named tables, read with their declared schemas.

Its folder is either an export, with one ``<table>.parquet`` file or directory per table, or the
output of a job, whose latest manifest lists the files of each table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.schema.tables import SCHEMAS, TABLES
from coachyard.sources.files import Folder

MANIFEST_DIR = "_releases"


@dataclass(frozen=True)
class TableFiles:
    """A table's data files, stored in its station's ``own`` folder or ``inherited`` from another.

    ``numbered_from`` is set if the last part holds the highest keys, sequential from that value.
    ``appends`` counts the batches appended in this folder since the last rewrite.
    With ``partition_by``, each part has one directory per value of that column.
    """

    schema: str
    own: list[str] = field(default_factory=list)
    inherited: list[str] = field(default_factory=list)
    format: str = "parquet"
    numbered_from: int | None = None
    appends: int = 0
    partition_by: str | None = None


class Feed(NamedTuple):
    """A feed's rows, with a ``version`` that changes when data is appended."""

    rows: DataFrame
    version: str


@dataclass(frozen=True)
class Station:
    """A catalog that exposes tables by name as lazy DataFrames, e.g. ``station["trips"]``."""

    spark: SparkSession
    folder: str | None = None
    files: Mapping[str, TableFiles] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    made_by: Mapping[str, str] | None = None
    release_number: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Station:
        """Open an export or the output of a job."""
        published = cls.published_in(spark, location)
        if published is not None:
            return published
        folder = Folder(spark, location)
        file_names = set(folder.names())
        files = {
            name: TableFiles(schema, [f"{name}.parquet"])
            for name, schema in SCHEMAS.items()
            if f"{name}.parquet" in file_names
        }
        if not files:
            raise FileNotFoundError(
                f"{folder.uri} holds neither an export nor a finished output"
            )
        return cls(spark, folder.uri, files)

    @classmethod
    def published_in(cls, spark: SparkSession, location: str) -> Station | None:
        """Return the latest committed release in an output folder, or None if there is none."""
        manifest_dir = Folder(spark, f"{location}/{MANIFEST_DIR}")
        manifest_names = [
            name for name in manifest_dir.names() if re.fullmatch(r"\d+\.json", name)
        ]
        if not manifest_names:
            return None
        manifest = json.loads(manifest_dir.read_text(max(manifest_names)))
        return cls(
            spark,
            Folder(spark, location).uri,
            {name: TableFiles(**entry) for name, entry in manifest["tables"].items()},
            made_by=manifest["made_by"],
            release_number=manifest["number"],
        )

    def __contains__(self, name: str) -> bool:
        return name in self.frames or name in self.files

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        df = self.read_files(name, self.paths(name))
        if name in TABLES and self.files[name].schema != SCHEMAS[name]:
            return df.selectExpr(*TABLES[name].columns)
        return df

    def with_tables(self, **frames: DataFrame) -> Station:
        """Return a copy with tables added or overridden by DataFrames from any Spark source."""
        return replace(self, frames={**self.frames, **frames})

    def feed(self, name: str, location: str | None = None) -> Feed:
        """Read one of the station's feeds, or a later batch of it from a Parquet file or folder."""
        paths = self.paths(name) if location is None else [location]
        df = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        size_bytes = sum(Folder(self.spark, path).size() for path in paths)
        return Feed(df, f"{location or name}, {size_bytes} bytes")

    def paths(self, name: str) -> list[str]:
        if name not in self.files:
            raise KeyError(f"{self.folder} has no table {name!r}")
        return [*self.files[name].inherited, *self._own_paths(name)]

    def written(self, name: str) -> DataFrame:
        """Read only a table's rows stored in this folder, including any extra columns the job wrote."""
        return self.read_files(name, self._own_paths(name))

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table or feed as a file stream."""

        def read_stream(path: str) -> DataFrame:
            # The file stream source rejects a single file's path, but accepts a glob that matches it.
            parent, _, basename = path.rpartition("/")
            reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
            return reader.parquet(f"{parent}/{{{basename}}}")

        return reduce(DataFrame.union, map(read_stream, self.paths(name)))

    def next_id(self, name: str) -> int:
        """Return the next surrogate key: above all stored and archived keys, and at least ``first_id``."""
        table = TABLES[name]
        if name not in self:
            return table.first_id
        if (
            name not in self.frames
            and (start_id := self.files[name].numbered_from) is not None
        ):
            return start_id + self.read_files(name, self.paths(name)[-1:]).count()
        key_dfs = [
            self[table_name].select(table.key)
            for table_name in (name, archive_of(name))
            if table_name in self
        ]
        max_id = reduce(DataFrame.union, key_dfs).agg(F.max(table.key[0])).first()[0]
        return table.first_id if max_id is None else max(table.first_id, max_id + 1)

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given files or parts of a table."""
        files = self.files[name]
        if files.partition_by and len(paths) > 1:
            # Spark discovers partitions under only one root at a time.
            return reduce(
                DataFrame.union, (self.read_files(name, [path]) for path in paths)
            )
        return self.spark.read.load(paths, format=files.format, schema=files.schema)

    def _own_paths(self, name: str) -> list[str]:
        return [f"{self.folder}/{part}" for part in self.files[name].own]


def archive_of(name: str) -> str:
    """Return the name of a table's archive table."""
    return f"archived_{name}"


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table or feed from a folder using its declared schema."""
    return Station.open(spark, location)[name]
