"""Atomic multi-table commits.

A job writes each table to a new directory, ``<output>/<table>/<part>``, and then commits one small
manifest that lists them. Readers resolve files through the manifest, so they never see partial
output from a failed job, and nothing is ever moved, overwritten or deleted. Unchanged files are
referenced in place instead of being copied.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame

from coachyard.sources.files import Folder
from coachyard.sources.parallel import concurrently
from coachyard.sources.scratch import scratch_scope, get_checkpoint_folder
from coachyard.sources.station import MANIFEST_DIR, Station, TableFiles

PARTS_PER_MERGE = 32


class Release:
    """An uncommitted snapshot of a station's tables."""

    def __init__(self, base: Station, folder: str, number: int) -> None:
        self.spark = base.spark
        self.folder = folder
        self.number = number
        self._files = dict(base.files)
        if base.folder != folder:
            for name, files in base.files.items():
                self._files[name] = replace(
                    files, own=[], inherited=base.paths(name), appends=0
                )

    @property
    def station(self) -> Station:
        """A view of the station that includes this release's uncommitted writes."""
        return Station(
            self.spark, self.folder, dict(self._files), release_number=self.number
        )

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        part, written_df = self._write(name, df, file_format)
        self._files[name] = TableFiles(_schema_ddl(df), [part], format=file_format)
        return written_df

    def append(
        self,
        name: str,
        df: DataFrame,
        first_id: int | None = None,
        merge_by: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append ``df`` to the table and return the new rows read back from storage.

        Pass ``first_id`` when the keys are sequential from it, so the next job can skip a scan for
        the maximum key. Earlier parts are compacted periodically, sorted by ``merge_by`` if given.
        ``partition_by`` enables partition pruning and must be the same on every append.
        """
        part, written_df = self._write(name, df, "parquet", partition_by)
        schema = _schema_ddl(df)
        previous = self._files.get(name, TableFiles(schema, partition_by=partition_by))
        parts = [*self._merged_parts(name, previous, merge_by), part]
        self._files[name] = replace(
            previous,
            schema=schema,
            own=parts,
            numbered_from=first_id,
            appends=previous.appends + 1,
        )
        return written_df

    def amend(
        self,
        name: str,
        keys: DataFrame,
        change: Callable[[DataFrame], DataFrame],
        may_insert: bool = False,
    ) -> None:
        """Apply ``change`` to all rows of the files containing any of ``keys`` (copy-on-write).

        If no file contains a matching key, nothing is written unless ``may_insert`` is set.
        """
        station = self.station
        previous = self._files[name]
        existing_df = station.read_files(name, station.paths(name))
        files = [
            _strip_scheme_and_authority(unquote(uri))
            for uri in existing_df.inputFiles()
        ]
        if len(files) == 1:
            affected = set() if keys.isEmpty() else set(files)
        else:
            file_keys = existing_df.select("_metadata.file_path", *keys.columns)
            matches = (
                file_keys.join(keys, keys.columns, "left_semi")
                .select("file_path")
                .distinct()
            )
            affected = {
                _strip_scheme_and_authority(unquote(uri))
                for (uri,) in matches.collect()
            }
        if not affected and not may_insert:
            return

        files_by_path = defaultdict(list)
        for file in files:
            for path in (file, *file.parents):
                files_by_path[path].append(file)
        to_rewrite = []

        def plan_rewrite(parts: list[str], prefix: str) -> list[str]:
            retained = []
            for part in parts:
                part_files = files_by_path[
                    part_path := _strip_scheme_and_authority(prefix + part)
                ]
                if affected.isdisjoint(part_files):
                    retained.append(part)
                elif all(file.parent == part_path for file in part_files):
                    retained += [
                        f"{part}/{file.name}"
                        for file in part_files
                        if file not in affected
                    ]
                    to_rewrite.extend(
                        f"{prefix}{part}/{f.name}" for f in part_files if f in affected
                    )
                else:
                    to_rewrite.append(prefix + part)
            return retained

        inherited = plan_rewrite(previous.inherited, "")
        own = plan_rewrite(previous.own, f"{self.folder}/")
        updated_df = change(
            station.read_files(name, to_rewrite).select(*station[name].columns)
        )
        part, _ = self._write(name, updated_df, "parquet")
        self._files[name] = TableFiles(_schema_ddl(updated_df), [*own, part], inherited)

    def concurrently(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run several table writes concurrently."""
        return concurrently(self.spark, *steps)

    def commit(self, made_by: Mapping[str, str]) -> Station:
        """Publish all writes atomically by creating the manifest."""
        manifest = {
            "number": self.number,
            "made_by": made_by,
            "tables": {
                name: asdict(files) for name, files in sorted(self._files.items())
            },
        }
        manifest_folder = Folder(self.spark, f"{self.folder}/{MANIFEST_DIR}")
        manifest_folder.create_text(
            f"{self.number:012d}.json", json.dumps(manifest, indent=1)
        )
        return replace(self.station, made_by=made_by)

    def _merged_parts(
        self, name: str, files: TableFiles, merge_by: str | None
    ) -> list[str]:
        """Return the table's non-inherited parts after running any compaction that is due.

        Every ``PARTS_PER_MERGE`` parts in a tier are compacted into one in the next tier. After n
        appends the manifest lists O(log n) parts, and each row was rewritten at most log n times.
        """
        full_tiers = 0
        while (
            files.appends and files.appends % PARTS_PER_MERGE ** (full_tiers + 1) == 0
        ):
            full_tiers += 1
        if not full_tiers:
            return files.own
        num_parts = full_tiers * (PARTS_PER_MERGE - 1) + 1
        df = self.station.read_files(name, self.station.paths(name)[-num_parts:])
        df = df.orderBy(merge_by) if merge_by else df.hint("rebalance")
        part, _ = self._write(name, df, "parquet", files.partition_by)
        return [*files.own[:-num_parts], part]

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: str | None = None,
    ) -> tuple[str, DataFrame]:
        part = f"{name}/{self.number:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/{part}"
        df.write.save(path, format=file_format, partitionBy=partition_by)
        return part, self.spark.read.load(path, format=file_format, schema=df.schema)


class JobOutput:
    """The output folder of one run, identified by its job, source and parameters.

    A job that consumes a feed includes the feed version in its parameters, so stale output from an
    older version is never treated as current. Without a location, the run gets a new folder under
    ``spark.checkpoint.dir``.
    """

    def __init__(
        self, source: Station, location: str | None, job: str, **parameters: Any
    ) -> None:
        spark = source.spark
        location = (
            location
            or f"{get_checkpoint_folder(spark)}/output/{job}-{uuid.uuid4().hex}"
        )
        self.source = source
        self.folder = Folder(spark, location).uri
        self.made_by = {"job": job, "source": source.folder}
        self.made_by.update({name: str(value) for name, value in parameters.items()})
        if self.folder == source.folder:
            raise ValueError(f"{job} needs an output folder other than its source")
        self.published = Station.published_in(spark, self.folder)
        if self.published is not None and self.published.made_by != self.made_by:
            raise FileExistsError(
                f"{self.folder} holds another run: {self.published.made_by}"
            )

    def is_published(self, number: int = 0) -> bool:
        return self.published is not None and self.published.release_number >= number

    def publish(self, write_fn: Callable[[Release], Any], number: int = 0) -> Station:
        """Call ``write_fn`` and commit its output, unless this release is already published."""
        if not self.is_published(number):
            release = Release(self.published or self.source, self.folder, number)
            with scratch_scope():
                write_fn(release)
            self.published = release.commit(self.made_by)
        return self.published

    def publish_next(self, write_fn: Callable[[Release], Any]) -> Station:
        """Call ``write_fn`` and commit its output as the next release."""
        return self.publish(
            write_fn, self.published.release_number + 1 if self.published else 1
        )

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a single table and return its rows read back from storage."""
        return self.publish(lambda release: release.replace(name, df)).written(name)


def _strip_scheme_and_authority(uri: str) -> PurePosixPath:
    """Strip a URI's scheme and authority, which Spark and Hadoop format differently."""
    return PurePosixPath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri))


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {spark_type}" for name, spark_type in df.dtypes)
