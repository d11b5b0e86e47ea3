"""Merkle trees stored as append-only logs, with each node written as soon as it is complete.

A node is complete once its last leaf is written, so the log lists a tree in postorder and a node's
position follows from the sizes of the subtrees to its left. No pointers are stored. Tasks can
therefore write aligned ranges of a log in parallel, and readers can address any node directly.

A forest is a DataFrame of leaves with the columns ``tree``, ``n_leaves`` (of that tree), a
zero-based ``index`` and ``digest``. Levels are numbered from the leaves, which are level 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chalkline.functions.sql import literal, agg_columns, alias_exprs, struct
from chalkline.llm import frames
from chalkline.operators.rows import union_by_name

PROOF_TYPE = "array<struct<before string, after string>>"

_NODE_COLUMNS = ("tree", "n_leaves", "level", "index", "position", "digest")
_SIBLING_KEY = ["tree", "parent"]


@dataclass(frozen=True)
class TreeShape:
    """Layout of a tree in which every ``fanout`` consecutive nodes share a parent, up to the root.

    The last sibling group of a level may be smaller. The methods take and return SQL expressions.
    """

    fanout: int = 16

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("a tree needs a fanout of at least 2")

    def span(self, level: str) -> str:
        """Return the number of leaves in a full subtree rooted at ``level``."""
        return f"{literal(self._spans())}[{level}]"

    def height(self, n_leaves: str) -> str:
        """Return the level of the root."""
        return f"({' + '.join(f'INT({n_leaves} > {span})' for span in self._spans())})"

    def position(self, level: str, index: str, n_leaves: str) -> str:
        """Return a node's log position, which is ``level`` entries after its last leaf.

        Each base-``fanout`` digit of that leaf's index counts the preceding full subtrees of the
        corresponding height.
        """
        last_leaf = f"(least(({index} + 1) * {self.span(level)}, {n_leaves}) - 1)"
        sizes = {
            span: (span * self.fanout - 1) // (self.fanout - 1)
            for span in self._spans()
        }
        preceding = [
            f"{last_leaf} DIV {span} % {self.fanout} * {n}" for span, n in sizes.items()
        ]
        return f"({' + '.join(preceding)} + {level})"

    def _spans(self) -> list[int]:
        return [span for level in range(49) if (span := self.fanout**level) <= 1 << 48]


def build_node_log(
    leaves: DataFrame, shape: TreeShape, levels_per_pass: int
) -> DataFrame:
    """Materialize all nodes of a forest, with the leaf columns plus ``level`` and ``position``.

    Each pass partitions the nodes into subtrees of ``levels_per_pass`` levels, so a tree of any
    size is spread over many tasks. The resulting subtree roots are the input to the next pass.
    """
    position = shape.position("0", "index", "n_leaves")
    nodes = leaves.selectExpr("*", *alias_exprs(level="0", position=position)).select(
        *_NODE_COLUMNS
    )
    pass_outputs, level = [], 0
    while not pass_outputs or not nodes.isEmpty():
        subtree_id = expr(f"index DIV {shape.fanout**levels_per_pass}")
        partitioned = nodes.repartition("tree", subtree_id).sortWithinPartitions(
            "tree", "index"
        )
        build = partial(_build_subtrees, fanout=shape.fanout, n_levels=levels_per_pass)
        pass_outputs.append(
            frames.materialize(
                partitioned.mapInArrow(build, nodes.schema), "merkle-log"
            )
        )
        level += levels_per_pass
        nodes = pass_outputs[-1].where(
            f"level = {level} AND n_leaves > {shape.fanout**level}"
        )
    return union_by_name(pass_outputs)


def get_roots(log: DataFrame, shape: TreeShape) -> DataFrame:
    """Return ``tree``, ``n_leaves`` and ``digest`` for each root, the last node in its log."""
    return log.where(f"index = 0 AND level = {shape.height('n_leaves')}").select(
        "tree", "n_leaves", "digest"
    )


def with_proofs(
    leaves: DataFrame, roots: DataFrame, log: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add an inclusion ``proof`` to each given leaf: its left and right siblings at every level.

    ``roots`` holds each ``tree``, its ``n_leaves`` and the ``proof`` that continues above its root.
    Its other columns are copied to the leaves. Proofs propagate down one level at a time, so no
    join key has more rows than a node has children, and a leaf's full proof is never shuffled.
    """
    height = shape.height("n_leaves")
    siblings = frames.materialize(_collect_siblings(leaves, log, shape), "merkle-runs")
    passthrough_cols = [
        name for name in roots.columns if name not in ("n_leaves", "proof")
    ]
    roots = roots.selectExpr(
        *passthrough_cols, "proof", "0L AS parent", f"greatest({height}, 1) AS level"
    )

    def extend_proof(slot: str) -> str:
        step = struct(
            before=f"array_join(slice(run, 1, {slot}), '')",
            after=f"array_join(slice(run, {slot} + 2, {shape.fanout}), '')",
        )
        return f"IF(run IS NULL, proof, array_prepend(proof, {step})) AS proof"

    propagated = []
    for level in range(siblings.agg(F.max("level")).first()[0] or 1, 0, -1):
        parents = union_by_name(
            [roots.where(f"level = {level}").drop("level"), *propagated]
        )
        level_siblings = siblings.where(f"level = {level}").drop("level")
        # Left join at level 1: the only leaf of a tree is its root and has no sibling group.
        parents = parents.join(
            level_siblings, _SIBLING_KEY, "left" if level == 1 else "inner"
        )
        children = parents.selectExpr(
            "*", "explode(sequence(0, size(run) - 1)) AS slot"
        )
        child_index = f"parent * {shape.fanout} + slot AS parent"
        propagated = [
            children.selectExpr(*passthrough_cols, extend_proof("slot"), child_index)
        ]
    joined = leaves.selectExpr("*", f"index DIV {shape.fanout} AS parent").join(
        parents, _SIBLING_KEY
    )
    leaf_slot = f"INT(index % {shape.fanout})"
    return joined.selectExpr("* EXCEPT (parent, run, proof)", extend_proof(leaf_slot))


def _collect_siblings(leaves: DataFrame, log: DataFrame, shape: TreeShape) -> DataFrame:
    """For each ancestor of the leaves, look up its child digests by log position, as ``run``."""
    levels = f"explode(sequence(1, {shape.height('n_leaves')})) AS level"
    ancestors = (
        leaves.where("n_leaves > 1")
        .selectExpr("tree", "n_leaves", "index", levels)
        .selectExpr(
            "tree", "n_leaves", "level", f"index DIV {shape.span('level')} AS parent"
        )
        .distinct()
    )
    first = f"parent * {shape.fanout}"
    last = f"(n_leaves - 1) DIV {shape.span('level - 1')}"
    child = f"explode(sequence({first}, least({first} + {shape.fanout - 1}, {last}))) AS child"
    child_positions = ancestors.selectExpr("*", child).selectExpr(
        *_SIBLING_KEY,
        "level",
        *alias_exprs(position=shape.position("level - 1", "child", "n_leaves")),
    )
    children = child_positions.join(
        log.select("tree", "position", "digest"), ["tree", "position"]
    )
    ordered_digests = "sort_array(collect_list(struct(position, digest))).digest"
    return children.groupBy(*_SIBLING_KEY, "level").agg(
        *agg_columns(run=ordered_digests)
    )


def _build_subtrees(
    batches: Iterator[pa.RecordBatch], fanout: int, n_levels: int
) -> Iterator[pa.RecordBatch]:
    """Emit whole aligned subtrees in postorder, buffering only each level's incomplete group."""
    pending_by_level = [[] for _ in range(n_levels)]
    for batch in batches:
        log = []
        for tree, n_leaves, level, index, position, digest in zip(
            *batch.to_pydict().values()
        ):
            if level == 0:
                log.append((tree, n_leaves, level, index, position, digest))
            for siblings in pending_by_level:
                last_index = (n_leaves - 1) // fanout**level
                if last_index == 0:
                    break
                siblings.append(digest)
                if len(siblings) < fanout and index < last_index:
                    break
                level = level + 1
                index = index // fanout
                position = position + 1
                digest = sha256("".join(siblings).encode()).hexdigest()
                log.append((tree, n_leaves, level, index, position, digest))
                siblings.clear()
        yield pa.RecordBatch.from_struct_array(pa.array(log, pa.struct(batch.schema)))
