"""A Parquet table with exactly-once merges of deliveries and micro-batches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockscout.storage import Folder

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
# Maps each partition to the versions that make it up, oldest first.
Layers = dict[str, list[str]]

# Number of commits for which a superseded layer remains readable.
GRACE_COMMITS = 20
MAX_LAYERS = 8
_UNPARTITIONED = "all"


class MergedTable:
    """A versioned table partitioned by a SQL expression, such as the month.

    ``merge`` and ``replace`` rewrite whole partitions (copy-on-write), which suits small aggregates. A table with a
    ``key`` also supports ``upsert``, which writes only the changed rows as a new layer of their partition. Readers
    then select the latest row per key (merge-on-read).

    Each write goes to a new folder under ``data``. A small file under ``commits`` then records the current layers of
    every partition, along with the writer's ``progress``. On file systems with atomic renames, data and progress stay
    consistent after an interruption at any point. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        part_by: str | None = None,
        key: Sequence[str] = (),
    ):
        self.folder = folder
        self._spark = spark
        self._data = Folder(spark, f"{folder}/data")
        self._commits = Folder(spark, f"{folder}/commits")
        self._part_by = part_by
        self._key = list(key)
        self._known_commits = len(self._commits.names("[0-9]*.json"))
        self._own_layers: dict[tuple[str, str], int] = {}

    @property
    def progress(self) -> Any:
        """The progress recorded by the latest commit, or None if the table has never been written."""
        return self._last_commit()["progress"]

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current rows of some or all partitions. Given a ``schema``, an unwritten table reads as empty."""
        commit = self._last_commit()
        if commit["schema"]:
            schema = StructType.fromJson(commit["schema"])
        elif schema is None:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._commits.path}"
            )
        selected = {
            partition: layers
            for partition, layers in commit["parts"].items()
            if partitions is None or partition in partitions
        }
        return self._newest_rows(selected, schema, commit["key"])

    def touched_parts(
        self, changes: DataFrame, touches: Sequence[str] = ()
    ) -> set[str]:
        """Return the partitions affected by ``changes``, using the SQL expressions in ``touches`` if given.

        This requires a separate scan, so materialize changes that are expensive to compute.
        """
        if not self._part_by:
            return {_UNPARTITIONED}
        partition_col = F.explode(
            F.array(*map(_partition_name, touches or [self._part_by]))
        )
        return {row[0] for row in changes.select(partition_col).distinct().collect()}

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFn,
        progress: Any,
        touches: Sequence[str] = (),
    ) -> None:
        """Overwrite the affected partitions (see ``touched_parts``) with ``merge_fn(existing, changes)``."""
        partitions = self.touched_parts(changes, touches)
        self.replace(
            merge_fn(self.read(partitions, changes.schema), changes),
            progress,
            partitions,
        )

    def replace(
        self, df: DataFrame, progress: Any, partitions: Collection[str] | None = None
    ) -> None:
        """Commit ``df`` as the new contents of the given partitions, or of the whole table."""
        current = self._last_commit()["parts"]
        retained = {
            partition: layers
            for partition, layers in current.items()
            if partitions is not None and partition not in partitions
        }
        written = self._write(df)
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"Rows fall in parts that were not to be replaced: {sorted(conflicts)}"
            )
        self._commit(retained, written, df.schema, progress)

    def upsert(self, changes: DataFrame, progress: Any) -> None:
        """Insert or update rows by key. ``changes`` must be unique per key, and a key must never change partition."""
        current = self._last_commit()["parts"]
        retained = {
            partition: self._layers_to_keep(partition, layers)
            for partition, layers in current.items()
        }
        to_compact = {
            partition: layers[len(retained[partition]) :]
            for partition, layers in current.items()
            if layers != retained[partition]
        }
        if to_compact:
            changes = upsert_by(*self._key)(
                self._newest_rows(to_compact, changes.schema, self._key), changes
            )
        self._commit(retained, self._write(changes), changes.schema, progress)

    def superseded_folders(self) -> list[str]:
        """List the data folders that the latest commit does not reference, for cleanup while no writer is running."""
        current = self._last_commit()["parts"]
        all_layers = (
            (version, partition)
            for version in self._data.names()
            for partition in self._parts_of(version)
        )
        return [
            self._path(version, partition)
            for version, partition in all_layers
            if version not in current.get(partition, ())
        ]

    def _layers_to_keep(self, partition: str, layers: list[str]) -> list[str]:
        """Return the layers to exclude from compaction.

        At ``MAX_LAYERS``, layers are compacted from newest to oldest until one is larger than all newer ones combined.
        """
        if len(layers) < MAX_LAYERS:
            return layers
        *sizes, compacted_bytes = (
            self._data.size_of(f"{version}/part={partition}") for version in layers
        )
        while sizes and sizes[-1] <= compacted_bytes:
            compacted_bytes += sizes.pop()
        return layers[: len(sizes)]

    def _newest_rows(
        self, partitions: Layers, schema: StructType | str, key: Sequence[str]
    ) -> DataFrame:
        if not partitions:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema)
        base = reader.parquet(
            *(
                self._path(layers[0], partition)
                for partition, layers in partitions.items()
            )
        )
        delta_paths = [
            self._path(version, partition)
            for partition, layers in partitions.items()
            for version in layers[1:]
        ]
        if not delta_paths:
            return base
        # Version names start with the commit number, so the latest file's path sorts last.
        latest = (
            reader.parquet(*delta_paths)
            .groupBy(*key)
            .agg(F.max_by(F.struct("*"), "_metadata.file_path").alias("row"))
        )
        return upsert_by(*key)(base, latest.select("row.*"))

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write a new version, sorted by the first key column so that lookups can skip most of each file."""
        version = f"{self._last_commit()['number'] + 1:09d}-{uuid.uuid4().hex[:8]}"
        partitioned_df = df.withColumn(
            "part",
            _partition_name(self._part_by) if self._part_by else F.lit(_UNPARTITIONED),
        )
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            partitioned_df = (
                partitioned_df.hint("rebalance", "part")
                if self._part_by
                else partitioned_df.hint("rebalance")
            )
        sorted_df = partitioned_df.sortWithinPartitions("part", *self._key[:1])
        sorted_df.write.partitionBy("part").parquet(f"{self._data.path}/{version}")
        return dict.fromkeys(self._parts_of(version), version)

    def _commit(
        self,
        retained: Layers,
        written: dict[str, str],
        schema: StructType,
        progress: Any,
    ) -> None:
        commit_number = self._last_commit()["number"] + 1
        partitions = retained | {
            partition: [*retained.get(partition, ()), version]
            for partition, version in written.items()
        }
        commit = dict(
            number=commit_number,
            progress=progress,
            parts=partitions,
            key=self._key,
            schema=schema.jsonValue(),
        )
        self._commits.create_text(f"{commit_number:09d}.json", json.dumps(commit))
        self._own_layers |= dict.fromkeys(written.items(), commit_number)
        self._tidy_up(partitions, commit_number)

    def _tidy_up(self, partitions: Layers, commit_number: int) -> None:
        """Delete this writer's expired layers so they do not accumulate. Layers from earlier runs are never deleted."""
        for (partition, version), last_used in list(self._own_layers.items()):
            if version in partitions.get(partition, ()):
                self._own_layers[partition, version] = commit_number
            elif commit_number - last_used > GRACE_COMMITS:
                self._data.discard_own(f"{version}/part={partition}")
                del self._own_layers[partition, version]

    def _parts_of(self, version: str) -> list[str]:
        return [
            name.removeprefix("part=") for name in self._data.names(f"{version}/part=*")
        ]

    def _path(self, version: str, partition: str) -> str:
        return f"{self._data.path}/{version}/part={partition}"

    def _last_commit(self) -> dict:
        while self._commits.has(f"{self._known_commits + 1:09d}.json"):
            self._known_commits += 1
        if not self._known_commits:
            return {
                "number": 0,
                "progress": None,
                "parts": {},
                "key": self._key,
                "schema": None,
            }
        return json.loads(self._commits.read_text(f"{self._known_commits:09d}.json"))


def _partition_name(value: str) -> Column:
    return F.expr(f"coalesce(string({value}), 'none')")


def month_sql(time_expr: str) -> str:
    """Return SQL for the ``yyyy-MM`` of a date or wall-clock timestamp, independent of the session time zone."""
    return f"left(string(date({time_expr})), 7)"


def upsert_by(*key: str) -> MergeFn:
    """Return a merge function that upserts changes into the existing rows by ``key``, using null-safe equality."""

    def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
        join_key = F.struct(*key).alias("_key")
        unchanged = existing.select("*", join_key).join(
            changes.select(join_key), "_key", "left_anti"
        )
        return unchanged.select(*changes.columns).union(changes)

    return upsert
