"""A manifest stored alongside a map's part files so that readers can detect missing or truncated parts.

Parsing alone is not enough: if a middle part of whole features is missing, the rest is still a valid FeatureCollection.
"""

from __future__ import annotations

from collections.abc import Container

from dockscout.storage import Folder

PART_PREFIX = "part-"
# Spark's readers skip names that begin with an underscore.
MANIFEST_NAME = "_PARTS"


def write_parts_manifest(folder: Folder) -> None:
    """Record the name and size of each part file just written to ``folder``."""
    folder.create_text(MANIFEST_NAME, "".join(_build_manifest_entries(folder).values()))


def differs_from_manifest(folder: Folder, part_names: Container[str]) -> bool:
    """Return whether the given part files differ from the manifest, or False if there is no manifest."""
    if not folder.has(MANIFEST_NAME):
        return False
    return "".join(
        entry
        for name, entry in _build_manifest_entries(folder).items()
        if name in part_names
    ) != folder.read_text(MANIFEST_NAME)


def _build_manifest_entries(folder: Folder) -> dict[str, str]:
    return {
        name: f"{name}\t{size}\n"
        for name, size in folder.file_sizes(f"{PART_PREFIX}*").items()
    }
