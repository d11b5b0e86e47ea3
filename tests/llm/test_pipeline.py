"""Test the pipeline on a synthetic corpus with known toxic, low-quality, duplicate and contaminated documents."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from chalkline.llm.frames import materialize
from chalkline.operators.rows import union_by_name
from tests.llm.corpus import by_id, make_documents, edge_case_rows, random_text
from tests.support.tables import make_df_with_schema

# (language, toxic suffix) for each labelled training text.
TRAINING_SPECS = [("ka", ""), ("lö", ""), ("ka", ""), ("ka", "grubwit snorf")]


def write_corpus(
    spark, folder: Path, docs, labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    tables = {
        "documents": docs,
        "labels": make_df_with_schema(
            spark, "doc_id bigint, quality int, toxic int", labels
        ),
        "benchmark": make_df_with_schema(
            spark, "item_id bigint, text string", benchmark_items
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, library):
    rng = Random(1)
    benchmark_text = random_text(rng, 30)
    original = random_text(rng, 2000)
    text_factories = {
        "clean": lambda: random_text(rng, 60),
        "toxicity": lambda: f"{random_text(rng, 30)} grubwit snorf {random_text(rng, 30)}",
        "quality": lambda: random_text(rng, 60).replace(" ", " | "),
        "near_duplicates": lambda: rng.choice(
            [original.upper()[:1] + original[1:], original]
        ),
        "decontamination": lambda: f"{random_text(rng, 40)} {benchmark_text}",
    }
    categories = rng.choices(list(text_factories), [6, 1, 1, 1, 1], k=300)
    texts, categories = [
        original,
        *(text_factories[category]() for category in categories),
    ], ["clean", *categories]
    labels = [
        (i, int(c != "quality"), int(c == "toxicity"))
        for i, c in enumerate(categories[:200])
    ]
    docs = make_documents(spark, texts)
    folder = write_corpus(spark, tmp_path, docs, labels, [(1, benchmark_text)])

    *filters, (_, encode) = corpus_pipeline.STAGES
    expected = docs.collect()
    for name, stage in filters:
        docs = materialize(stage(spark, docs, folder), name)
        expected = [row for row in expected if categories[row.doc_id] != name]
        assert sorted(docs.collect()) == expected
    encoded = by_id(encode(spark, docs, folder), "ids", "is_lossless")
    assert encoded == {row.doc_id: (library.encode(row.text), True) for row in expected}


@pytest.mark.parametrize(
    ("table", "kept"), [("odd_docs", [None, 3, 4, 5, 6, 7, 8]), ("no_docs", [])]
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(
    request, spark, tmp_path, table, kept
):
    folder = write_corpus(spark, tmp_path, request.getfixturevalue(table), [], [])
    encoded_df = corpus_pipeline.run(spark, folder)
    assert [row.doc_id for row in encoded_df.orderBy("doc_id").collect()] == kept


def test_pipeline_filters_edge_case_rows_using_labels_and_benchmark(
    spark, tmp_path, odd_docs
):
    rng = Random(2)
    texts = {row[0]: row[1] for row in edge_case_rows()}
    train_docs = [
        f"{random_text(rng, 40, lang)} {toxic_suffix}"
        for lang, toxic_suffix in TRAINING_SPECS * 60
    ]
    train_docs = make_documents(spark, train_docs).selectExpr(
        "doc_id + 100 AS doc_id", "* EXCEPT (doc_id)"
    )
    null_id_rows = [(None, f"{random_text(rng, 20)} grubwit snorf")] * 2
    docs = union_by_name(
        [
            odd_docs,
            train_docs,
            make_df_with_schema(spark, "doc_id bigint, text string", null_id_rows),
        ]
    )
    labels = [
        (100 + i, 1, int(bool(toxic_suffix)))
        for i, (_, toxic_suffix) in enumerate(TRAINING_SPECS * 60)
    ]
    labels += [(None, 0, 1), (7, None, None), *labels[:9]]
    benchmark_items = [
        (1, " ".join(texts[6].split()[-20:])),
        (None, texts[None]),
        (2, None),
        (3, ""),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels, benchmark_items * 2)
    )
    prose_rows = (
        encoded_df.where("doc_id IS NULL OR doc_id > 5").orderBy("doc_id").collect()
    )
    clean_ids = sorted({doc_id for doc_id, _, toxic in labels if toxic == 0})
    assert [row.doc_id for row in prose_rows] == [7, 8, *clean_ids]


def test_resumes_only_interrupted_runs_with_unchanged_input_files(
    spark, tmp_path, monkeypatch
):
    folder = write_corpus(spark, tmp_path, make_documents(spark, "abcde"), [], [])
    executed_stages = []

    def run_and_collect_ids(fail_at: int | None = None) -> list[int]:
        def run_stage(stage_index, spark, docs, sf_dir):
            if stage_index == fail_at:
                raise OSError("simulated crash")
            executed_stages.append(stage_index)
            return docs.where(f"doc_id != {stage_index}")

        executed_stages.clear()
        stages = [
            (f"without {stage_index}", partial(run_stage, stage_index))
            for stage_index in range(3)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
        )

    with pytest.raises(OSError):
        run_and_collect_ids(fail_at=2)
    assert (run_and_collect_ids(), executed_stages) == ([3, 4], [2])
    assert (run_and_collect_ids(), executed_stages) == ([3, 4], [0, 1, 2])
    with pytest.raises(OSError):
        run_and_collect_ids(fail_at=2)
    make_documents(spark, "abcd").write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    assert (run_and_collect_ids(), executed_stages) == ([3, 3, 4], [0, 1, 2])
