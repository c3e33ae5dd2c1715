"""Safely overwrite the output of a previous job run."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockscout.storage import Folder

# Entries left by a completed or interrupted write: marker files, part files, maps, and month or zoom partitions.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"[_.].*|part-.*|map(-\d+)?\.geojson|(file_month|zoom)=.*"
)


def overwrite_output(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    divided_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Overwrite an output folder. Raises ``FileExistsError`` if it contains anything other than previous output."""
    unexpected = [
        name
        for name in Folder(df.sparkSession, folder).names()
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} is not an output folder: it holds {unexpected[0]}"
        )
    writer = (
        df.write.format(file_format)
        .mode("overwrite")
        .options(partitionOverwriteMode="static", **options)
    )
    (writer.partitionBy(*divided_by) if divided_by else writer).save(folder)
