"""Tests for quality scoring: classification of held-out documents and host/path priors."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from chalkline.llm import quality
from tests.llm.corpus import assert_rows_preserved, by_id, make_documents, random_text

LABEL_SCHEMA = "doc_id bigint, quality int"
EVIDENCE_SCHEMA = "doc_id bigint, digest bigint, host string, path string, log_odds double, label double"


def low_quality_text(rng: Random) -> str:
    """Generate deliberately corrupted text: uppercase, symbol-separated, or a repeated phrase."""
    text = random_text(rng, rng.randint(20, 80))
    return rng.choice(
        [text.upper(), text.replace(" ", " | "), f"{random_text(rng, 3)} " * 20]
    )


def score_ambiguous_documents(
    spark, site_counts: dict[tuple, tuple[int, int]]
) -> dict[tuple, float]:
    """Score one extra document with zero log-odds per site, given its (good, bad) document counts."""
    rows = [(i, 0, *site, 0.0, None) for i, site in enumerate(site_counts)]
    for site, (n_good, n_bad) in site_counts.items():
        rows += [(-1, 0, *site, 20.0, None)] * n_good + [
            (-1, 0, *site, 0.0, 0.0)
        ] * n_bad
    scored_df = quality.combine_with_sites(
        spark.createDataFrame(rows, EVIDENCE_SCHEMA).coalesce(2)
    )
    scores = by_id(scored_df.where("doc_id >= 0"), "score")
    return {site: scores[i] for i, site in enumerate(site_counts)}


def test_drops_unlabelled_low_quality_text_and_keeps_prose(spark):
    rng = Random(1)
    is_good = [rng.random() < 0.8 for _ in range(400)]
    texts = [
        random_text(rng, rng.randint(3, 200)) if good else low_quality_text(rng)
        for good in is_good
    ]
    labels_df = spark.createDataFrame(
        [(i, int(good)) for i, good in enumerate(is_good[:150])], LABEL_SCHEMA
    )
    filtered_df = quality.drop_low_quality(
        make_documents(spark, texts), labels_df, "source", "lang"
    )
    assert sorted(by_id(filtered_df, "text")) == [
        i for i, good in enumerate(is_good) if good
    ]


def test_word_features_distinguish_structurally_similar_texts(spark):
    rng = Random(2)

    def make_prose() -> str:
        return random_text(rng, rng.randint(30, 120))

    def make_spam() -> str:
        """Replace six-letter words with synthetic spam terms of the same length."""
        return re.sub(
            r"\b\w{6}\b", lambda _: f"deal{rng.choice(ascii_lowercase)}z", make_prose()
        )

    def make_gibberish() -> str:
        """Randomise lowercase letters, a deliberate corruption absent from the labelled data."""
        return re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), make_prose())

    factories = (
        [make_prose] * 200
        + [make_spam] * 40
        + [make_prose, make_spam, make_gibberish] * 30
    )
    labels = [
        (i, int(factory is make_prose)) for i, factory in enumerate(factories[:240])
    ]
    docs_df = make_documents(spark, [factory() for factory in factories])
    scored_df = quality.score_quality(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), "source", "lang"
    )
    assert by_id(scored_df, "predicted") == {
        i: int(factory is make_prose) for i, factory in enumerate(factories)
    }


def test_host_and_path_rates_match_per_document_reference(spark):
    rng = np.random.default_rng(3)
    host = rng.integers(8, size=400) ** 2 // 7
    path = rng.integers(3, size=400)
    log_odds = rng.normal(0, 2, 8)[host] + rng.normal(0, 2, (8, 3))[host, path]
    label = np.where(
        rng.random(400) < 0.5, log_odds + rng.logistic(size=400) > 0, np.nan
    )
    pdf = pd.DataFrame(
        {"host": host, "path": path, "log_odds": log_odds, "label": label}
    )
    pdf["good"] = pdf.label.fillna(1 / (1 + np.exp(-pdf.log_odds)))

    def estimate_prior_strength(groups: list[tuple[pd.Series, pd.Series]]) -> float:
        excess_variance = max_excess_variance = 0
        for group, parent in groups:
            sampling_variance = (
                parent.mean() * (1 - parent.mean()) * (1 - len(group) / len(parent))
            )
            excess_variance += (
                len(group) * (group.mean() - parent.mean()) ** 2 - sampling_variance
            )
            max_excess_variance += sampling_variance * (len(group) - 1)
        return 1 / np.clip(excess_variance / max_excess_variance, 1e-6, 0.5) - 1

    host_groups = dict(list(pdf.groupby("host").good))
    global_rate = (pdf.good.sum() + 1) / 402
    host_strength = estimate_prior_strength(
        [(group, pd.Series([global_rate] * 400)) for group in host_groups.values()]
    )
    path_strength = estimate_prior_strength(
        [
            (group, host_groups[h])
            for (h, _), group in pdf.groupby(["host", "path"]).good
        ]
    )
    expected = {}
    for i, row in pdf.iterrows():
        other_paths = pdf.good[(host == row.host) & (path != row.path)]
        same_path = pdf.good[(host == row.host) & (path == row.path)].drop(i)
        host_weight = len(other_paths) + host_strength
        host_rate = (other_paths.sum() + host_strength * global_rate) / host_weight
        prior_weight = path_strength * host_weight / (path_strength + host_weight + 1)
        path_rate = (same_path.sum() + prior_weight * host_rate) / (
            len(same_path) + prior_weight
        )
        odds = (
            np.exp(row.log_odds)
            * path_rate
            / (1 - path_rate)
            * (1 - global_rate)
            / global_rate
        )
        expected[i] = pytest.approx((host_rate, path_rate, odds / (1 + odds)))
    evidence_df = spark.createDataFrame(
        pdf.drop(columns="good").assign(doc_id=pdf.index, digest=0)
    )
    scored_df = quality.combine_with_sites(evidence_df.replace(float("nan"), None))
    assert by_id(scored_df, "host_rate", "path_rate", "score") == expected


def test_score_at_threshold_is_predicted_good(spark):
    evidence_df = spark.createDataFrame(
        [(0, 0, None, None, 0.0, None)], EVIDENCE_SCHEMA
    ).coalesce(1)
    assert by_id(quality.combine_with_sites(evidence_df), "score", "predicted") == {
        0: (0.5, 1)
    }


def test_site_effect_on_ambiguous_documents_grows_with_sample_size(sprawling):
    site_counts = {(f"mixed{i}", "a"): (5 + 3 * i, 35 - 3 * i) for i in range(11)}
    site_counts |= {
        ("good", "a"): (60, 0),
        ("good", "new"): (0, 0),
        ("sparse", "a"): (1, 0),
    }
    site_counts |= {
        ("bad", "a"): (0, 60),
        ("split", "news"): (30, 5),
        ("split", "spam"): (5, 30),
    }
    site_counts |= {("new", "a"): (0, 0), (None, "a"): (0, 1)}
    scores = score_ambiguous_documents(sprawling, site_counts)
    assert scores["new", "a"] == scores[None, "a"] == pytest.approx(0.5)
    assert (
        0.5 < scores["sparse", "a"] < 0.9 < scores["good", "new"] < scores["good", "a"]
    )
    assert (
        scores["bad", "a"]
        < 0.05
        < scores["split", "spam"]
        < 0.45
        < 0.55
        < scores["split", "news"]
    )


def test_site_differences_within_sampling_noise_do_not_affect_scores(spark):
    site_counts = {
        (f"host{i}", path): (9 + i % 3, 11 - i % 3) for i in range(9) for path in "ab"
    }
    assert list(
        score_ambiguous_documents(spark, site_counts).values()
    ) == pytest.approx([0.5] * 18, abs=1e-4)


def test_host_and_path_handles_valid_malformed_and_null_urls(spark):
    urls = [
        "https://News.example.org/world/a?x=1",
        "http://example.org/top",
        "no url",
        None,
    ]
    actual = spark.createDataFrame([(url,) for url in urls], "url string")
    actual = [tuple(row) for row in actual.select(*quality.host_and_path()).collect()]
    assert actual == [
        ("news.example.org", "world"),
        ("example.org", None),
        *[(None, None)] * 2,
    ]


@pytest.mark.parametrize("session", ["spark", "sprawling"])
def test_scores_edge_case_rows(request, session, odd_docs):
    spark = request.getfixturevalue(session)
    odd_docs = spark.read.parquet(*odd_docs.inputFiles())
    labels = [
        (0, 1),
        (1, None),
        (None, 0),
        (5, 0),
        (6, 1),
        (7, 1),
        (7, 1),
        (8, 1),
        (99, 0),
    ]
    scored_df = quality.score_quality(
        odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA), "source", "lang"
    )
    assert_rows_preserved(scored_df, odd_docs)
    scores = by_id(scored_df, "score")
    assert [scores[i] for i in range(3)] == [0, 0, 0] and 0 < scores[5] < 0.5
    assert all(0.5 < scores[i] <= 1 for i in (6, 7, 8, 9, 10, 11, None))


def test_empty_labels_drop_only_texts_without_words(spark, odd_docs, no_docs):
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    filtered_df = quality.drop_low_quality(odd_docs, labels_df, "source", "lang")
    assert (
        filtered_df.collect()
        == odd_docs.where("doc_id > 2 OR doc_id IS NULL").collect()
    )
    assert (
        quality.drop_low_quality(no_docs, labels_df, "source", "lang").collect() == []
    )
