"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so exact copies do not add to its cost.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockscout.llm.batches import map_batches
from dockscout.llm.pigeonring import BLOCK_SIZE, find_spanning_links
from dockscout.llm.text import document_key
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.graphs import find_component_representatives
from dockscout.storage import materialize_as_parquet

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

_BATCH_BYTES = 1 << 19
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def find_near_duplicates(
    documents: DataFrame,
    shingle: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (the lowest id in its cluster).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a cluster. Null
    texts and texts without words have fingerprint 0 and are linked like any other. Duplicate rows each produce an
    output row. ``component_id`` is null only if every id in the cluster is null. Other columns are ignored, and empty
    input produces empty output.
    """
    fingerprints_df = materialize_as_parquet(
        fingerprints(documents, shingle), "fingerprints"
    )
    clustered_df = fingerprints_df.join(
        _cluster_fingerprints(fingerprints_df, max_distance, block_size), "fingerprint"
    )
    return clustered_df.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` cluster: the one with the lowest id.

    Ties on id are broken by text hash and then by the remaining columns. As long as the keys of the dropped rows are
    small enough to broadcast, text is only shuffled for rows with duplicate keys.
    """
    fingerprints_df = materialize_as_parquet(
        fingerprints(documents, shingle), "fingerprints"
    )
    canonical_keys = _cluster_fingerprints(
        fingerprints_df, max_distance, block_size
    ).where("holds_keeper")
    canonical_keys = canonical_keys.selectExpr(
        "keeper AS document", "holds_keeper AS stays"
    )
    key_status_df = (
        fingerprints_df.groupBy("document")
        .count()
        .join(canonical_keys, "document", "left")
    )
    affected_keys = materialize_lookup(
        key_status_df.where("stays IS NULL OR count > 1").drop("count")
    )
    keyed_df = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    deduped_df = keyed_df.join(affected_keys, "document", "left_anti")
    if not affected_keys.where("stays").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy(
                F.to_json(F.col("row").dropFields("text"))
            )
        )
        ties_df = keyed_df.join(
            materialize_lookup(affected_keys.where("stays")), "document", "left_semi"
        ).withColumn("place", row_number)
        deduped_df = deduped_df.union(
            materialize_as_parquet(
                ties_df.where("place = 1").drop("place"), "repeated-keepers"
            )
        )
    return deduped_df.select("row.*")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_SIZE) -> DataFrame:
    """Return each ``document`` key with its SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split into words on
    ASCII whitespace, and only A-Z are lowercased. A shingle is ``shingle`` consecutive words joined by spaces, or all
    the words if there are fewer.
    """
    simhash = map_batches(
        F.col("text").cast("binary"),
        partial(_simhash, shingle=shingle),
        "bigint",
        _BATCH_BYTES,
    )
    return documents.select(
        document_key().alias("document"), simhash.alias("fingerprint")
    )


def _simhash(texts: pa.Array, shingle: int) -> pa.Array:
    """Compute each text's SimHash, deriving the per-bit counts from a histogram of each hash byte."""
    hashes = [_shingle_hashes(text or b"", shingle) for text in texts.to_pylist()]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the key of its cluster's canonical document, ``keeper``.

    ``holds_keeper`` is true for the canonical document's own fingerprint.
    """
    sort_key = F.struct(F.isnull("document.doc_id").alias("nameless"), "document")
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("eldest")),
        "distinct-fingerprints",
    )
    components_df = find_component_representatives(
        find_spanning_links(distinct_df, max_distance, block_size)
    )
    linked_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    canonical_by_component = linked_df.groupBy("leader").agg(
        F.min("eldest").alias("group_eldest")
    )
    canonical_by_fingerprint = components_df.join(
        canonical_by_component, "leader"
    ).selectExpr("node AS fingerprint", "group_eldest")
    clusters_df = distinct_df.join(
        canonical_by_fingerprint, "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(group_eldest, eldest).document AS keeper",
        "coalesce(group_eldest, eldest) = eldest AS holds_keeper",
    )
    return materialize_as_parquet(clusters_df, "groups")
