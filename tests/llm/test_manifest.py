"""Test Merkle manifests against reference trees built level by level in a single process."""

from __future__ import annotations

from collections import Counter

import pytest

from chalkline.llm import postorder
from chalkline.llm.manifest import (
    Manifest,
    find_added_documents,
    verify_copy,
    build_manifest,
    inclusion_proofs,
)
from tests.llm import merkle
from tests.llm.corpus import DOCUMENT_SCHEMA, by_id, edge_case_rows

# Sizes are at or near powers of the fanout (3). The names sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {None: 2, "": 1, "-": 3, "Z": 4, "a": 9, "é": 10, "～": 28, "🙂": 100}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return [
        (i * 37 % 157 - 9, f"Text {i}", "ka", source, i)
        for i, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def manifest(sprawling, rows) -> Manifest:
    docs = sprawling.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    return build_manifest(docs, fanout=3, builder_levels=2)


def assert_proofs_match_reference(
    actual, rows: list[tuple], fanout: int, doc_ids=None
) -> None:
    expected = Counter(
        (row[0], row[3], merkle.leaf_of(row), subroot, root, tuple(proof))
        for row, subroot, root, proof in merkle.build_proofs(rows, fanout)
        if doc_ids is None or row[0] in doc_ids
    )
    assert (
        Counter((*row[:5], tuple(map(tuple, row.proof))) for row in actual) == expected
    )


def test_log_stores_each_tree_in_postorder_at_computed_positions(manifest):
    def visit(level: int, index: int, n_leaves: int) -> list[tuple[int, int]]:
        child_slots = range(3 * index, 3 * index + 3) if level else []
        children = [c for c in child_slots if c * 3 ** (level - 1) < n_leaves]
        return [
            *(node for c in children for node in visit(level - 1, c, n_leaves)),
            (level, index),
        ]

    position_expr = manifest.shape.position("level", "index", "n_leaves")
    nodes = (
        manifest.log.selectExpr("*", f"{position_expr} AS computed")
        .orderBy("position")
        .collect()
    )
    assert len({node.tree for node in nodes}) == len(SOURCE_SIZES) + 1
    for name in {node.tree for node in nodes}:
        log = [node for node in nodes if node.tree == name]
        assert [(n.level, n["index"]) for n in log] == visit(
            log[-1].level, 0, log[0].n_leaves
        )
        assert (
            [n.position for n in log]
            == [n.computed for n in log]
            == list(range(len(log)))
        )


def test_reloaded_manifest_returns_proofs_for_selected_documents(
    spark, manifest, rows, output
):
    manifest.save(output)
    actual = inclusion_proofs(
        Manifest.load(spark, output), "doc_id IN (-9, 65, 100)"
    ).collect()
    assert_proofs_match_reference(actual, rows, 3, doc_ids={-9, 65, 100})


def test_verification_fails_only_for_modified_and_missing_rows(
    sprawling, manifest, rows
):
    modified = [
        (*rows[20][:1], "text 20", *rows[20][2:]),
        (*rows[2][:2], None, *rows[2][3:]),
    ]
    duplicate_id_row = (rows[30][0], "another text under the same id", *rows[30][2:])
    unchanged = [row for row in rows if row not in (rows[20], rows[2], rows[50])]
    copy = [*unchanged, *modified, duplicate_id_row, (999, "new", "ka", "a", 3)]
    copy = sprawling.createDataFrame(copy, DOCUMENT_SCHEMA).coalesce(2)
    actual = verify_copy(manifest, copy).collect()
    assert_proofs_match_reference(actual, rows, 3)
    proofs = {row.doc_id: row.proof for row in actual}
    expected = {
        row[0]: merkle.root_from_proof(merkle.leaf_of(row), proofs[row[0]])
        for row in modified
    }
    failed = {row.doc_id: row.folded_root for row in actual if not row.verified}
    assert failed == expected | {rows[50][0]: None}
    assert find_added_documents(manifest, copy).collect() == [("a", 999)]


def test_each_edge_case_row_is_a_verified_leaf(odd_docs):
    actual = verify_copy(build_manifest(odd_docs), odd_docs).collect()
    assert_proofs_match_reference(actual, edge_case_rows(), 16)
    assert all(row.verified for row in actual)


def test_single_document_is_root_and_empty_corpus_has_no_root(odd_docs, no_docs):
    single_doc_df = odd_docs.where("doc_id = 3")
    leaf = merkle.leaf_of(edge_case_rows()[3])
    actual = by_id(
        verify_copy(build_manifest(single_doc_df), single_doc_df),
        "subroot",
        "root",
        "proof",
        "verified",
    )
    assert actual == {3: (leaf, leaf, [], True)}
    empty_manifest = build_manifest(no_docs)
    assert (
        empty_manifest.root is None
        and verify_copy(empty_manifest, odd_docs).collect() == []
    )


def test_tree_shape_rejects_fanout_of_one():
    with pytest.raises(ValueError, match="fanout"):
        postorder.TreeShape(1)
