"""Merkle tree manifest with one root hash for the whole corpus and a short inclusion proof for each document.

Each source has a tree over its documents in ID order, and a top-level tree combines the per-source subroots. A node is
the SHA-256 of the concatenated hex digests of up to 16 children. Leaf positions come from bitmap ranks, so documents
are never sorted, and each level is built by placing child digests in their parent's slots by position.
"""

from __future__ import annotations

from functools import cached_property, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscout.llm.bitmap_ranks import rank_ids
from dockscout.operators.frames import materialize_lookup, with_columns_evaluated_once
from dockscout.operators.ordering import with_row_numbers
from dockscout.storage import (
    Folder,
    IterationStore,
    make_scratch_path,
    materialize_as_parquet,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
# One entry per level from leaf to root, holding the concatenated digests of the left and right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"


class Manifest:
    """Persisted levels of the per-source trees (under ``documents``) and the top-level tree (under ``sources``).

    Each node has a ``tree`` key, a ``position`` within a level of ``width`` nodes, a ``digest`` and ``children``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._lower, self._upper = (
            _read_levels(spark, f"{folder}/{name}") for name in ("documents", "sources")
        )

    @classmethod
    def build(cls, documents_df: DataFrame, folder: str | None = None) -> Manifest:
        """Write the manifest of ``documents_df`` to a new directory. Texts are hashed in full and never shuffled.

        Every row becomes a leaf, including duplicates. A null source gets its own tree and sorts first, as do null IDs
        within a source. Ties on source and ID are broken by digest. Columns outside ``LEAF_FIELDS`` are ignored, and
        empty input has no root.
        """
        spark = documents_df.sparkSession
        folder = folder or make_scratch_path(spark, "manifest")
        with IterationStore(spark) as store:
            leaves_df = rank_ids(
                store.store(_build_leaves(documents_df)),
                "tree",
                "doc_id",
                tie_break="digest",
            )
            subroots_df = _write_levels(leaves_df, f"{folder}/documents").select(
                "tree.source", "level", "digest"
            )
        sources_df = with_row_numbers(subroots_df, ["source"], "position")
        _write_levels(
            sources_df.selectExpr("*", "0 AS tree", f"{subroots_df.count()}L AS width"),
            f"{folder}/sources",
        )
        return cls(spark, folder)

    @property
    def root(self) -> str | None:
        """The root hash of the corpus, or None if the corpus is empty."""
        root_row = self._upper[-1].first()
        return root_row and root_row["digest"]

    @property
    def leaves(self) -> DataFrame:
        """The ``source``, ``doc_id``, per-source ``position`` and ``leaf`` digest of each document in the manifest."""
        return self._lower[0].selectExpr(
            "tree.source", "doc_id", "position", "digest AS leaf"
        )

    def verify(self, documents_df: DataFrame) -> DataFrame:
        """Verify each row against the stored leaf with the same ``source`` and ``doc_id``.

        Returns both keys, the stored ``leaf``, ``subroot``, ``root`` and ``proof``, the ``folded_root`` recomputed from
        the current row and that proof, and ``verified``, which is true if the two roots match. If several leaves share
        an ID, the first with a matching digest is used, falling back to the first overall. Rows absent from the
        manifest are unverified and have no proof.
        """
        proofs_df = _add_proofs(
            self._locate(_build_leaves(documents_df)),
            self._lower,
            self._proven_subroots,
        )
        return with_columns_evaluated_once(
            proofs_df,
            folded_root=compute_root_from_proof(F.col("digest"), F.col("proof")),
        ).selectExpr(
            "tree.source",
            "doc_id",
            "leaf",
            "top.*",
            "proof",
            "folded_root",
            "(folded_root = top.root) IS TRUE AS verified",
        )

    def missing(self, documents_df: DataFrame) -> DataFrame:
        """Return ``source`` and ``doc_id`` of manifest rows missing from ``documents_df``, preserving duplicates."""
        return self.leaves.select("source", "doc_id").exceptAll(
            _build_leaves(documents_df).select("tree.source", "doc_id")
        )

    def _locate(self, leaves_df: DataFrame) -> DataFrame:
        """Add the stored ``position`` and ``leaf``. Unmatched rows get hashed negative positions to avoid skew."""
        stored_df = self._lower[0]
        join_key = F.struct("tree", "doc_id").alias("key")
        by_id_df = stored_df.groupBy(join_key).agg(
            F.min(F.struct("position", "digest")).alias("first")
        )
        by_digest_df = materialize_lookup(
            stored_df.where("tied")
            .groupBy("digest")
            .agg(F.min("position").alias("own"))
        )
        joined_df = (
            leaves_df.select("*", join_key)
            .join(by_digest_df, "digest", "left")
            .join(by_id_df, "key", "left")
        )
        position_expr = (
            f"coalesce(own, first.position, -{FAN_OUT} - crc32(digest)) AS position"
        )
        return joined_df.selectExpr(
            *leaves_df.columns,
            position_expr,
            "if(own IS NULL, first.digest, digest) AS leaf",
        )

    @cached_property
    def _proven_subroots(self) -> DataFrame:
        """Each source's ``tree`` key, subroot ``level``, ``top`` (subroot and corpus root) and subroot ``proof``."""
        root_df = _get_roots(self._upper).selectExpr(
            "*", "digest AS top", f"CAST(array() AS {PROOF_TYPE}) AS proof"
        )
        sources_df = _add_proofs(self._upper[0], self._upper, root_df).selectExpr(
            "struct(source) AS tree",
            "level",
            "struct(digest AS subroot, top AS root) AS top",
            "proof",
        )
        return materialize_as_parquet(sources_df, "subroots")


def leaf_digest() -> Column:
    """Hash the leaf fields, encoding each as ``<byte length>:<value>``, or as ``-`` if it is null."""
    fields = [F.col(name).cast("string") for name in LEAF_FIELDS]
    length_prefixed = [
        F.coalesce(F.concat(F.octet_length(field), F.lit(":"), field), F.lit("-"))
        for field in fields
    ]
    return F.sha2(F.concat(*length_prefixed), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its proof, without reading the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, siblings: F.sha2(
            F.concat(siblings.before, acc, siblings.after), 256
        ),
    )


def _build_leaves(documents_df: DataFrame) -> DataFrame:
    """Build one leaf per document. The ``tree`` key wraps the source in a struct so that joins on it are null-safe."""
    tree_key = F.struct(F.col("source").cast("string").alias("source"))
    return documents_df.select(
        tree_key.alias("tree"),
        F.col("doc_id").cast("bigint"),
        leaf_digest().alias("digest"),
    )


def _write_levels(nodes_df: DataFrame, folder: str) -> DataFrame:
    """Build each tree bottom-up, writing every level to Parquet, and return the root nodes."""
    spark = nodes_df.sparkSession
    levels = []
    max_width = None
    for level in count():
        nodes_df.write.parquet(f"{folder}/level-{level}")
        levels.append(
            spark.read.schema(nodes_df.schema).parquet(f"{folder}/level-{level}")
        )
        max_width = max_width or levels[0].agg(F.max("width")).first()[0] or 1
        if FAN_OUT**level >= max_width:
            return _get_roots(levels)
        nodes_df = _build_parent_nodes(levels[-1].where("width > 1"))


def _build_parent_nodes(nodes_df: DataFrame) -> DataFrame:
    slots_df = nodes_df.selectExpr(
        "tree",
        f"position DIV {FAN_OUT} AS position",
        f"(width + {FAN_OUT - 1}) DIV {FAN_OUT} AS width",
        f"(int(position % {FAN_OUT}), digest) AS slot",
    )
    grouped_df = slots_df.groupBy("tree", "position", "width").agg(
        F.map_from_entries(F.collect_list("slot")).alias("slots")
    )
    parents_df = grouped_df.selectExpr(
        "* EXCEPT (slots)",
        "transform(sequence(0, size(slots) - 1), at -> slots[at]) AS children",
    )
    return parents_df.withColumn("digest", F.sha2(F.array_join("children", ""), 256))


def _read_levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    num_levels = len(Folder(spark, folder).names("level-*"))
    if not num_levels:
        raise FileNotFoundError(f"{folder} holds no levels of a manifest")
    return [
        spark.read.parquet(f"{folder}/level-{level}") for level in range(num_levels)
    ]


def _get_roots(levels: list[DataFrame]) -> DataFrame:
    """Return the ``level`` and ``digest`` of the root of each ``tree``."""
    root_dfs = (
        df.where("width = 1").withColumn("level", F.lit(level))
        for level, df in enumerate(levels)
    )
    return reduce(
        DataFrame.union, (df.select("tree", "level", "digest") for df in root_dfs)
    )


def _add_proofs(
    leaves_df: DataFrame, levels: list[DataFrame], roots_df: DataFrame
) -> DataFrame:
    """Propagate each tree's ``top`` and ``proof`` down to ``leaves_df``, prepending one proof step per level.

    Working top-down shuffles each proof once for the 16 children that share it, and no join key has more than 16 rows.
    """
    left_siblings = "array_join(slice(run, 1, slot), '')"
    right_siblings = f"array_join(slice(run, slot + 2, {FAN_OUT}), '')"
    proof_expr = f"if(run IS NULL, above, array(struct({left_siblings} AS before, {right_siblings} AS after)) || above) AS proof"
    proofs_df = None
    for level, nodes_df in reversed(list(enumerate([leaves_df, *levels[1:]]))):
        parents_df = roots_df.where(F.col("level") == level).selectExpr(
            "tree", "0L", "NULL", "top", "proof"
        )
        if proofs_df is not None:
            parents_df = parents_df.union(
                proofs_df.select("tree", "position", "children", "top", "proof")
            )
        parents_df = parents_df.toDF("tree", "parent", "run", "top", "above").hint(
            "merge"
        )
        children_df = nodes_df.selectExpr(
            "*",
            f"position DIV {FAN_OUT} AS parent",
            f"int(position % {FAN_OUT}) AS slot",
        )
        proofs_df = children_df.join(parents_df, ["tree", "parent"], "left").selectExpr(
            *nodes_df.columns, "top", proof_expr
        )
    return proofs_df
