"""Incremental, exactly-once loading of monthly deliveries into a table, regardless of how the rows are supplied.

For each ``file_month``, the table's progress references receipts: Parquet logs of the record IDs already ingested.
New data is detected in one of two ways:

- Rows in a *landing* folder are tracked by file. A manifest next to each receipt identifies its files by path, size
  and modification time, and a listed file is never read again. A new file is loaded in full. New files are only
  deduplicated against the receipts if a listed file was modified or deleted, in which case they are treated as its
  replacement.
- All other rows are tracked by a per-month checksum, which requires a scan of their IDs. If a known month has a new
  checksum, its rows are deduplicated against the receipts and only the unprocessed ones are applied.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.sinks.merged_table import MergedTable
from dockscout.storage import Folder, materialize

Progress = dict[str, list[dict[str, str]]]
ApplyFn = Callable[[DataFrame, Progress], None]
Transform = Callable[[DataFrame], DataFrame]

# Spark evaluates filters on this expression during file listing, so non-matching files are never opened.
_FILE_KEY = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def load_incrementally(
    table: MergedTable,
    rows: DataFrame,
    id_col: str,
    apply_fn: ApplyFn,
    months_per_commit: int,
    landing: str | None = None,
    copies_count: bool = True,
) -> DataFrame:
    """Pass unprocessed rows to ``apply_fn``, oldest month first, and return the table's contents.

    ``apply_fn`` must commit the rows together with the progress it receives. An interruption loses at most
    ``months_per_commit`` months of work. If ``rows`` is the entire contents of a file or folder, pass that path as
    ``landing``.

    Rows with the same ``id_col`` value must be identical. If ``copies_count`` is true, a record is applied as many
    times as it has occurred in a single delivery, or in the landing folder at one time. Otherwise, a processed record
    is skipped in all later deliveries.
    """
    progress: Progress = table.progress or {}
    tracker = (
        _FileChangeTracker(rows, landing, table, progress)
        if landing
        else _ChecksumChangeTracker(rows, id_col, progress)
    )
    for months in batched(sorted(tracker.waiting), months_per_commit):
        month_filter = F.col("file_month").isin(*months)
        key_cols = ["file_month", id_col]
        incoming = tracker.read(months).where(month_filter)
        new_rows = incoming.drop("_file")
        receipt = incoming.select(*key_cols, "_file", F.lit(False).alias("_skipped"))
        receipt_paths = {
            f"{table.folder}/{entry['receipt']}"
            for month in months
            for entry in progress.get(month, ())
        }
        if receipt_paths and (not copies_count or tracker.may_repeat(months)):
            history = (
                rows.sparkSession.read.schema(receipt.schema)
                .parquet(*receipt_paths)
                .where(month_filter)
            )
            processed_keys = history.where("_skipped IS NOT TRUE").select(*key_cols)
            if copies_count:
                processed_keys = processed_keys.exceptAll(
                    history.where(_is_in("_file", tracker.standing(months))).select(
                        *key_cols
                    )
                )
            new_rows = materialize(
                _filter_unprocessed(new_rows, processed_keys, copies_count)
            )
            applied_keys = new_rows.select(*key_cols, F.lit(None), F.lit(False))
            receipt = receipt.withColumn("_skipped", F.lit(True)).union(applied_keys)
        receipt_name = f"receipts/{uuid.uuid4().hex}"
        receipt.write.parquet(f"{table.folder}/{receipt_name}")
        for month, entry in tracker.record(months, receipt_name).items():
            progress.setdefault(month, []).append({**entry, "receipt": receipt_name})
        apply_fn(new_rows, progress)
    if table.progress is None:
        apply_fn(rows.limit(0), progress)
    return table.read()


def make_aggregate_applier(
    table: MergedTable, prepare: Transform, aggregate: Transform
) -> ApplyFn:
    """Return a function that merges a delivery into an aggregate table.

    ``prepare`` converts incoming rows to the table's schema, and ``aggregate`` reduces them to one row per key.
    """

    def merge(delivery: DataFrame, progress: Progress) -> None:
        table.merge(
            prepare(delivery),
            lambda existing, changes: aggregate(existing.unionByName(changes)),
            progress,
        )

    return merge


class _ChecksumChangeTracker:
    """Detects pending months (``waiting``) using a checksum of each month's row count and summed ID hashes."""

    def __init__(self, rows: DataFrame, id_col: str, progress: Progress):
        seen = {
            (month, entry.get("checksum"))
            for month, entries in progress.items()
            for entry in entries
        }
        checksum = F.concat_ws(
            " ", F.count("*"), F.sum(F.xxhash64(id_col).cast("decimal(38, 0)"))
        )
        self.waiting = dict(
            set(map(tuple, rows.groupBy("file_month").agg(checksum).collect())) - seen
        )
        self._rows = rows

    def read(self, months: Collection[str]) -> DataFrame:
        return self._rows.withColumn("_file", F.lit(None).cast("bigint"))

    def may_repeat(self, months: Collection[str]) -> bool:
        return True

    def standing(self, months: Collection[str]) -> set[int]:
        return set()

    def record(
        self, months: Collection[str], receipt_name: str
    ) -> dict[str, dict[str, str]]:
        return {month: {"checksum": self.waiting[month]} for month in months}


class _FileChangeTracker:
    """Detects pending months (``waiting``) and their unprocessed files.

    A file may span several months and is complete only once all of them have been applied.
    """

    def __init__(
        self, rows: DataFrame, landing: str, table: MergedTable, progress: Progress
    ):
        self._rows = rows
        self._progress = progress
        self._folder = Folder(rows.sparkSession, table.folder)
        listing = rows.sparkSession.read.format("binaryFile").load(landing)
        self._paths: dict[int, str] = dict(
            listing.selectExpr(_FILE_KEY, "path").collect()
        )

        self._applied: dict[str, set[int]] = defaultdict(set)
        self._months_in: dict[int, int] = {}
        for manifest in {
            entry.get("manifest") for entries in progress.values() for entry in entries
        } - {None}:
            for file in json.loads(self._folder.read_text(manifest)):
                self._applied[file["month"]].add(file["key"])
                self._months_in[file["key"]] = file["months"]
        applied_month_counts = Counter(
            key for keys in self._applied.values() for key in keys
        )
        pending_keys = [
            key
            for key in self._paths
            if applied_month_counts[key] != self._months_in.get(key)
        ]

        file_months = (
            self._files(pending_keys).select("_file", "file_month").distinct().collect()
        )
        self._months_in |= dict(Counter(key for key, _ in file_months))
        self.waiting: dict[str, set[int]] = {}
        for key, month in file_months:
            if key not in self._applied[month]:
                self.waiting.setdefault(month, set()).add(key)

    def read(self, months: Collection[str]) -> DataFrame:
        """Read the pending files, excluding months that an interrupted run already applied from them."""
        file_keys = set().union(*(self.waiting[month] for month in months))
        rows = self._files(file_keys)
        for month in months:
            if applied_keys := file_keys & self._applied[month]:
                rows = rows.where(
                    (F.col("file_month") != month) | ~_is_in("_file", applied_keys)
                )
        return rows

    def may_repeat(self, months: Collection[str]) -> bool:
        """Return whether the table has rows for these months that cannot be traced to a current landing file."""
        has_checksum = any(
            "checksum" in entry
            for month in months
            for entry in self._progress.get(month, ())
        )
        return has_checksum or any(
            key not in self._paths for month in months for key in self._applied[month]
        )

    def standing(self, months: Collection[str]) -> set[int]:
        """Return the keys of applied files that still exist unmodified."""
        return {
            key
            for month in months
            for key in self._applied[month]
            if key in self._paths
        }

    def record(
        self, months: Collection[str], receipt_name: str
    ) -> dict[str, dict[str, str]]:
        manifest_entries = [
            {
                "month": month,
                "key": key,
                "path": self._paths[key],
                "months": self._months_in[key],
            }
            for month in months
            for key in self.waiting[month]
        ]
        self._folder.create_text(f"{receipt_name}.json", json.dumps(manifest_entries))
        return dict.fromkeys(months, {"manifest": f"{receipt_name}.json"})

    def _files(self, keys: Collection[int]) -> DataFrame:
        return self._rows.where(_is_in(_FILE_KEY, keys)).withColumn(
            "_file", F.expr(_FILE_KEY)
        )


def _is_in(sql_expr: str, keys: Collection[int]) -> Column:
    return F.expr(
        f"{sql_expr} IN ({', '.join(f'{key}L' for key in keys)})" if keys else "false"
    )


def _filter_unprocessed(
    incoming: DataFrame, processed_keys: DataFrame, copies_count: bool
) -> DataFrame:
    incoming_keys = incoming.select(*processed_keys.columns)
    new_keys = (
        incoming_keys.exceptAll(processed_keys)
        if copies_count
        else incoming_keys.subtract(processed_keys)
    )
    deduplicated = incoming.join(
        new_keys, processed_keys.columns, "left_semi"
    ).distinct()
    return deduplicated.join(new_keys, processed_keys.columns).select(*incoming.columns)
