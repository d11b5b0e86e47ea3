"""A Merkle manifest of a dataset: a single root digest that commits to every document.

Each source's documents, ordered by ``doc_id``, are the leaves of a tree whose root is the source's
*subroot*. The subroots, ordered by source, are the leaves of the *top tree*, whose root identifies
the whole dataset. An inclusion proof lets anyone with that root verify a single document.
All digests are lowercase hexadecimal SHA-256, and a parent hashes its children's hex digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    monotonically_increasing_id,
    sha2,
    struct,
)

from chalkline.functions.sql import literal, agg_columns, alias_exprs
from chalkline.llm import frames, postorder
from chalkline.llm.postorder import PROOF_TYPE, TreeShape
from chalkline.operators.ordered import group_sum, sum_before, with_running_aggregates

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Source trees are keyed by the length-prefixed source, which is never empty, so this cannot collide.
_TOP_TREE_KEY = "''"


@dataclass(frozen=True)
class Manifest:
    """The ``leaves`` and ``sources`` with their tree positions, and the ``log`` of all nodes.

    ``root`` is None for an empty dataset.
    """

    leaves: DataFrame
    sources: DataFrame
    log: DataFrame
    shape: TreeShape
    root: str | None

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The root is written last, as a commit marker."""
        for name in ("leaves", "sources", "log"):
            getattr(self, name).write.parquet(f"{folder}/{name}", compression="zstd")
        metadata = alias_exprs(
            root=f"STRING({literal(self.root)})", fanout=literal(self.shape.fanout)
        )
        self.log.sparkSession.range(1).selectExpr(*metadata).write.json(
            f"{folder}/root"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest written by ``save``."""
        metadata = spark.read.json(f"{folder}/root", "root string, fanout int").first()
        tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("leaves", "sources", "log")
        )
        return cls(*tables, TreeShape(metadata.fanout), metadata.root)


def leaf_digest() -> Column:
    """Hash a document's ``FIELDS``, each encoded as ``<bytes>:<value>``, or ``-`` if null."""
    return expr(f"sha2(concat({', '.join(map(_length_prefix_sql, FIELDS))}), 256)")


def build_manifest(
    docs: DataFrame, fanout: int = 16, builder_levels: int = 3
) -> Manifest:
    """Build a manifest with one leaf per row. Each text is read once, in full, and never shuffled.

    Null sources and ids sort first and are distinct from empty strings; sources compare by their
    UTF-8 bytes. Rows that share a source and an id are ordered by digest, and each duplicate row
    gets its own leaf. Other columns are ignored. An empty table has no leaves and no root. A text
    of any length needs only one extra copy. ``builder_levels`` affects only how work is split.
    """
    shape = TreeShape(fanout)
    # A unique tiebreaker allows even identical rows to be split across slices.
    row_id = monotonically_increasing_id().alias("serial")
    hashed = frames.materialize(
        _hash_documents(docs).select("*", row_id), "leaf-digests"
    )
    leaves = _assign_leaf_indices(hashed, ["doc_id", "digest", "serial"]).drop("serial")
    leaves = frames.materialize(leaves, "merkle-leaves")
    log = postorder.build_node_log(leaves, shape, builder_levels)

    tree_sources = leaves.where("index = 0").select("tree", "source")
    subroots = postorder.get_roots(log, shape).join(tree_sources, "tree")
    subroots = subroots.selectExpr(
        "source", "n_leaves AS n_docs", "digest", f"{_TOP_TREE_KEY} AS tree"
    )
    sources = frames.materialize(
        _assign_leaf_indices(subroots, ["source"]), "merkle-sources"
    )
    top_tree_log = postorder.build_node_log(sources, shape, builder_levels)
    root_row = postorder.get_roots(top_tree_log, shape).first()
    return Manifest(
        leaves, sources, log.union(top_tree_log), shape, root_row and root_row.digest
    )


def inclusion_proofs(manifest: Manifest, where: Column | str = "true") -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` per leaf.

    ``where`` filters the leaves on ``doc_id`` and ``source``. A proof has one step per level from
    the leaf to the root, holding the sibling digests ``before`` and ``after`` the node.
    """
    return _attach_proofs(manifest, manifest.leaves.where(where))


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["before"], node, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def verify_copy(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Verify a dataset ``copy``, adding ``folded_root`` and ``verified`` to ``inclusion_proofs``.

    Each leaf's root is recomputed from the copy's row with the same source and ``doc_id``. If
    several rows match, the one equal to the leaf is used, or else the one with the smallest digest.
    If none match, ``folded_root`` is null and the leaf is not verified. Use
    ``find_added_documents`` to find rows whose keys are not in the manifest.
    """
    doc_key = struct("tree", "doc_id").alias("place")
    copy_digests = frames.materialize(
        _hash_documents(copy).select(doc_key, "digest").distinct(), "copy-digests"
    )
    exact_digests = copy_digests.selectExpr("digest", "digest AS intact")
    fallback_digests = copy_digests.groupBy("place").agg(
        *agg_columns(other="min(digest)")
    )
    leaves = manifest.leaves.select("*", doc_key)
    leaves = frames.join_skewed(
        leaves, exact_digests, ["digest"], spread_by="index", how="left"
    )
    leaves = frames.join_skewed(
        leaves, fallback_digests, ["place"], spread_by="index", how="left"
    )
    leaves = leaves.selectExpr(
        *manifest.leaves.columns, "coalesce(intact, other) AS presented"
    )
    return (
        _attach_proofs(manifest, frames.materialize(leaves, "audited-leaves"))
        .withColumn("folded_root", folded_root("presented", "proof"))
        .selectExpr("* EXCEPT (presented)", "folded_root <=> root AS verified")
    )


def find_added_documents(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Return the ``source`` and ``doc_id`` pairs that are in ``copy`` but not in the manifest."""
    doc_keys = copy.selectExpr("STRING(source) AS source", "doc_id")
    return doc_keys.subtract(manifest.leaves.select("source", "doc_id").distinct())


def _length_prefix_sql(value: str) -> str:
    return f"coalesce(concat(octet_length(STRING({value})), ':', STRING({value})), '-')"


def _hash_documents(docs: DataFrame) -> DataFrame:
    tree = expr(_length_prefix_sql("source")).alias("tree")
    source = col("source").cast("string")
    return docs.select(tree, source, "doc_id", leaf_digest().alias("digest"))


def _assign_leaf_indices(leaves: DataFrame, order_by: list[str]) -> DataFrame:
    """Index each tree's leaves, using slices because tree sizes can be arbitrarily skewed."""
    aggregates = {"index": sum_before("1L"), "n_leaves": group_sum("1L")}
    return with_running_aggregates(
        leaves, ["tree"], order_by, sliced=True, **aggregates
    )


def _attach_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    log, shape = manifest.log, manifest.shape
    top_tree = manifest.sources.where("index = 0")
    top_tree = top_tree.selectExpr(
        "tree", "n_leaves", f"CAST(array() AS {PROOF_TYPE}) AS proof"
    )
    subroot_proofs = postorder.with_proofs(
        manifest.sources, top_tree, log, shape
    ).selectExpr(
        *alias_exprs(
            tree=_length_prefix_sql("source"),
            n_leaves="n_docs",
            subroot="digest",
            proof="proof",
        )
    )
    leaf_proofs = postorder.with_proofs(
        leaves, frames.materialize(subroot_proofs, "subroot-proofs"), log, shape
    )
    root_expr = f"STRING({literal(manifest.root)}) AS root"
    excluded_columns = "doc_id, source, digest, subroot, tree, index, n_leaves"
    return leaf_proofs.selectExpr(
        "doc_id",
        "source",
        "digest AS leaf",
        "subroot",
        root_expr,
        f"* EXCEPT ({excluded_columns})",
    )
