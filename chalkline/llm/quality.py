"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each document from the structural and word features of its text. The scores, or
the labels where available, are aggregated by path and by host. Each path's good-document rate is
shrunk towards its host's rate, and each host's towards the corpus rate, with the shrinkage estimated
from the variance across paths and hosts. The path rate then replaces the corpus rate as the prior.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    try_parse_url,
    when,
    xxhash64,
)

from chalkline.functions.sql import literal, agg_columns, alias_exprs
from chalkline.llm import frames, tasks
from chalkline.llm.text_classifier import fit_classifier

THRESHOLD = 0.5

_SITE_KEY = ["host", "path"]


def host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory; each is null if missing."""
    host, path = (try_parse_url(url_col, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), nullif(regexp_extract(path, "^/([^/]*)/", 1), lit(""))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str | Column,
    path: str | Column,
    max_examples: int = 100_000,
) -> DataFrame:
    """Estimate the probability that each row of ``docs`` would be labelled ``quality`` 1.

    Returns ``doc_id``, the text's ``digest``, ``text_score`` (from the full text only),
    ``host_rate`` (the good-document rate on the host's other paths), ``path_rate`` (the rate among
    the other documents on the same path), the combined ``score``, and ``predicted`` (1 if the score
    is at least 0.5). The classifier is trained on at most ``max_examples`` labelled documents,
    sampled by hash; the rates are computed over all documents.

    Null texts and texts with no words score 0. A null host falls back to the corpus rate, and a
    host's null paths are grouped as one path. Null labels are ignored; with no labels, every text
    containing a word passes. Text in a language with no positive examples looks scrambled to the
    classifier. Duplicate rows are preserved and each is counted. Empty input gives empty output,
    and extra columns are ignored. Each text is processed whole, using about 25 times its size in
    memory.
    """
    host, path = (
        col(column) if isinstance(column, str) else column for column in (host, path)
    )
    quality_labels = frames.materialize(
        frames.binary_labels(labels, "quality"), "quality-labels"
    )
    model_bc = tasks.broadcast_model(
        docs.sparkSession, fit_classifier(docs, quality_labels, max_examples)
    )
    evidence = docs.select(
        "doc_id",
        frames.text_digest(),
        when(host.isNotNull(), xxhash64(host)).alias("host"),
        xxhash64(path).alias("path"),
        tasks.apply_text_udf(
            lambda texts: model_bc.value.log_odds(texts), "double"
        ).alias("log_odds"),
    )
    evidence = frames.look_up(
        evidence, quality_labels, ["doc_id"], spread_by="digest", how="left"
    )
    return combine_with_sites(frames.materialize(evidence, "quality-evidence"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: str | Column, path: str | Column
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` predicts to be good."""
    rejected = score_quality(docs, labels, host, path).where("predicted = 0")
    rejected = frames.materialize(rejected.select("doc_id", "digest"), "low-quality")
    return frames.filter_documents(docs, rejected, "left_anti")


def combine_with_sites(evidence: DataFrame) -> DataFrame:
    """Combine any classifier's ``log_odds`` with host and path priors, as in ``score_quality``.

    ``evidence`` must also have ``doc_id``, ``digest``, ``host``, ``path`` and a nullable ``label``.
    Null ``log_odds`` mark an unusable text, which scores 0.
    """
    text_score = f"coalesce({_sigmoid('log_odds')}, 0)"
    scored = evidence.selectExpr(
        "*", *alias_exprs(text_score=text_score, good=f"coalesce(label, {text_score})")
    )
    path_stats = scored.groupBy(*_SITE_KEY).agg(
        *agg_columns(path_n="count(*)", path_good="sum(good)")
    )
    path_stats = frames.materialize(path_stats, "quality-paths")
    total_aggs = agg_columns(host_n="sum(path_n)", host_good="sum(path_good)")
    n_docs, n_good = (total or 0 for total in path_stats.agg(*total_aggs).first())
    corpus_rate = literal((n_good + 1) / (n_docs + 2))
    host_stats = path_stats.where("host IS NOT NULL").groupBy("host").agg(*total_aggs)
    host_stats = frames.materialize(host_stats, "quality-hosts")
    site_stats = frames.materialize(
        frames.look_up(path_stats, host_stats, ["host"], spread_by="path"),
        "quality-sites",
    )

    host_prior = _prior_strength(
        host_stats, "host", parent_n=literal(n_docs), parent_rate=corpus_rate
    )
    path_prior = _prior_strength(
        site_stats, "path", parent_n="host_n", parent_rate="host_good / host_n"
    )
    # Avoid double counting: the host rate excludes this path, and the path rate this document.
    host_weight = f"(host_n - path_n + {host_prior})"
    host_rate = f"(greatest(host_good - path_good, 0) + {host_prior} * {corpus_rate}) / {host_weight}"
    # Account for both path variance around the true host rate and the error in estimating that rate.
    strength = f"({path_prior} * {host_weight} / ({path_prior} + {host_weight} + 1))"
    path_rate = (
        f"(path_good - good + {strength} * host_rate) / (path_n - 1 + {strength})"
    )
    logit_shift = (
        f"ln(path_rate / (1 - path_rate)) - ln({corpus_rate} / (1 - {corpus_rate}))"
    )
    return (
        frames.look_up(scored, site_stats, _SITE_KEY, spread_by="doc_id", how="left")
        .withColumn("host_rate", expr(f"coalesce({host_rate}, {corpus_rate})"))
        .withColumn(
            "path_rate", expr(f"least(coalesce({path_rate}, {corpus_rate}), 1 - 1e-12)")
        )
        .withColumn(
            "score", expr(f"coalesce({_sigmoid(f'log_odds + {logit_shift}')}, 0)")
        )
        .select("doc_id", "digest", "text_score", "host_rate", "path_rate", "score")
        .withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
    )


def _prior_strength(
    group_stats: DataFrame, level: str, parent_n: str, parent_rate: str
) -> str:
    """Estimate the parent rate's pseudo-count with the beta-binomial method of moments."""
    n = f"{level}_n"
    sampling_var = f"({parent_rate}) * (1 - {parent_rate}) * (1 - {n} / {parent_n})"
    excess_var = (
        f"sum({n} * pow({level}_good / {n} - {parent_rate}, 2) - {sampling_var})"
    )
    (correlation,) = group_stats.selectExpr(
        f"try_divide({excess_var}, sum({sampling_var} * ({n} - 1)))"
    ).first()
    return literal(1 / float(np.clip(correlation or 0, 1e-6, 0.5)) - 1)


def _sigmoid(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"
