"""Tests for the output schemas and results of the built-in corpus queries on the sample tables."""

from __future__ import annotations

import html
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from chalkline.llm import queries
from chalkline.llm.__main__ import main


@pytest.fixture(scope="module")
def docs(medium_data) -> pd.DataFrame:
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{medium_data}/{name}.parquet").set_index("doc_id")
        for name in ("documents", "labels")
    )
    return docs_pdf.join(labels_pdf)


@pytest.fixture
def per_document(spark, medium_data, docs):
    """Return a helper that runs a query, checks its leading columns and IDs, and joins it to the documents."""

    def run_query(query, schema_prefix: str) -> pd.DataFrame:
        result_df = query(spark, medium_data)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            f"doc_id bigint, {schema_prefix}"
        )
        result_pdf = result_df.toArrow().to_pandas().set_index("doc_id")
        assert sorted(result_pdf.index) == sorted(docs.index)
        return docs.join(result_pdf)

    return run_query


def held_out(pdf: pd.DataFrame, fold: int, n_folds: int) -> pd.DataFrame:
    assert list(pdf.held_out) == [crc32(b"%d" % i) % n_folds == fold for i in pdf.index]
    return pdf[pdf.held_out]


def test_flags_only_documents_containing_benchmark_items(per_document, medium_data):
    result_pdf = per_document(queries.benchmark_overlap, "contaminated boolean")
    benchmark_items = pd.read_parquet(
        f"{medium_data}/benchmark.parquet"
    ).text.str.lower()
    contains_item = [
        any(item in text for item in benchmark_items)
        for text in result_pdf.text.str.lower()
    ]
    assert list(result_pdf.contaminated) == contains_item and set(
        result_pdf.similarity
    ) == {0, 1}


def test_round_trip_digests_match_sentencepiece(per_document, library):
    schema_prefix = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    for row in per_document(queries.piece_round_trip, schema_prefix).itertuples():
        ids = library.encode(row.text)
        digests = [
            sha256(text.encode())
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert row[-3:] == (len(ids), *(digest.hexdigest() for digest in digests))


@pytest.mark.usefixtures("spark")
def test_cli_writes_token_counts(medium_data, docs, library, output):
    main(["token_count", medium_data, output])
    result_pdf = docs.join(pd.read_parquet(output).set_index("doc_id"))
    assert list(result_pdf.n_tokens) == [
        len(ids) for ids in library.encode(list(result_pdf.text))
    ]
    assert result_pdf.over_limit.any() and result_pdf.over_limit.equals(
        result_pdf.n_tokens > 4096
    )


def test_quality_predictions_match_held_out_labels(per_document):
    result_pdf = per_document(queries.quality_score, "score double, predicted int")
    for labelled_pdf in (result_pdf.dropna(), held_out(result_pdf, 3, 5).dropna()):
        assert (labelled_pdf.predicted == labelled_pdf.quality).mean() > 0.99


def test_identifies_language_of_held_out_documents(per_document):
    result_pdf = per_document(
        queries.language_id, "held_out boolean, lang_pred string, score double"
    )
    held_out_pdf = held_out(result_pdf, 1, 3)
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.99


def test_detects_held_out_toxicity_without_false_positives(per_document):
    result_pdf = per_document(
        queries.toxicity_score, "held_out boolean, score double, predicted int"
    )
    held_out_pdf = held_out(result_pdf, 0, 5).dropna()
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] == 0 and positive_rates[1] > 0.6


def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(per_document):
    count_columns = ", ".join(
        f"{name} bigint" for name in ("n_tokens", "n_known", "train_tokens")
    )
    schema_prefix = (
        f"held_out boolean, {count_columns}, base_score double, score double"
    )
    result_pdf = per_document(queries.ngram_perplexity, schema_prefix)
    held_out_pdf = held_out(result_pdf, 2, 7)
    train_pdf = result_pdf[~result_pdf.held_out]
    assert (
        set(result_pdf.train_tokens)
        == {train_pdf.n_tokens.sum()}
        == {train_pdf.n_known.sum()}
    )
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_extracts_article_text_from_each_page(spark, medium_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|b|br)>", page.split("<article>")[1].split("</article>")[0]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = pd.read_parquet(f"{medium_data}/pages.parquet").itertuples()
    expected = {
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    }
    assert set(queries.page_text(spark, medium_data).collect()) == expected


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, medium_data):
    embeddings = (
        pd.read_parquet(f"{medium_data}/embeddings.parquet")
        .set_index("vec_id")
        .embedding
    )
    vectors = np.stack(embeddings).astype(float)
    expected = set()
    for query_id in embeddings.index[embeddings.index % 20 == 0]:
        scores = pd.Series(vectors @ embeddings[query_id], embeddings.index).drop(
            query_id
        )
        expected |= {(query_id, vec_id) for vec_id in scores.nlargest(20).index}
    actual = set(
        queries.nearest_vectors(spark, medium_data)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
