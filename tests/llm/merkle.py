"""Pure-Python reference implementation of Merkle manifests, computed level by level."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from itertools import groupby

Proof = list[tuple[str, str]]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    """Return the leaf hash of a row in the documents table schema."""
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def root_from_proof(node_hash: str, proof: Proof) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def tree(leaves: list[str], fanout: int) -> tuple[str, list[Proof]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    groups = [leaves[start : start + fanout] for start in range(0, len(leaves), fanout)]
    root, parent_proofs = tree([digest(*group) for group in groups], fanout)
    steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *proof]
        for group_steps, proof in zip(steps, parent_proofs, strict=True)
        for step in group_steps
    ]


def build_proofs(
    rows: Iterable[tuple], fanout: int = 16
) -> list[tuple[tuple, str, str, Proof]]:
    """Return ``(row, subroot, root, proof)`` for each row, using one subtree per source."""

    def sort_key(row: tuple) -> tuple:
        source_key = (row[3] is not None, (row[3] or "").encode())
        return source_key, row[0] is not None, row[0] or 0, leaf_of(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[3])
    ]
    subtrees = [tree([*map(leaf_of, group)], fanout) for group in source_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(group, leaf_proofs, strict=True)
    ]
