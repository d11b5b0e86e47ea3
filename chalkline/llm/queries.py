"""Predefined corpus queries, each applying one operator to a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chalkline.llm import (
    decontamination,
    extraction,
    kneser_ney,
    language,
    lexical_search,
    near_duplicates,
    neighbours,
    piece_codec,
    quality,
    quality_rules,
    token_counts,
    toxicity,
)
from chalkline.llm.frames import in_fold, read_corpus_table


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best passage's similarity."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_items(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
        "matches",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return piece_codec.round_trip(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one of three folds ``held_out`` from training."""
    docs = _documents_with_fold(spark, folder, fold=1, n_folds=3)
    models = language.fit_language_models(docs.where(~col("held_out")))
    return language.identify_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 4,096-token context window."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, folder, "documents"), limit=4096
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score quality using source and language priors, with one of five label folds ``held_out``."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = in_fold(3, n_folds=5)
    scored = quality.score_quality(
        docs, labels.where(~held_out), host="source", path="lang"
    )
    evidence_cols = ("text_score", "host_rate", "path_rate")
    return scored.select(
        "doc_id", "score", "predicted", *evidence_cols, held_out.alias("held_out")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicates.group_near_duplicates(
        docs, shingle_words=3, max_distance=3
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds ``held_out`` from training."""
    docs = _documents_with_fold(spark, folder, fold=0, n_folds=5)
    labels = read_corpus_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs.where(~col("held_out")), labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extraction.extract_main_text(read_corpus_table(spark, folder, "pages"))


def ngram_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents under a trigram model, with one of seven folds ``held_out`` from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, n_folds=7)
    model = kneser_ney.fit_language_model(docs.where(~held_out), order=3)
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    index = neighbours.build_index(embeddings)
    queries = embeddings.where("vec_id % 20 = 0")
    calibration = neighbours.calibrate(index, queries, k=20)
    top_k = neighbours.nearest_neighbours(index, queries, k=20, calibration=calibration)
    return top_k.withColumn("calibrated_recall", lit(calibration.recall))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and outlier check result for its language and source."""
    return quality_rules.apply_quality_rules(
        read_corpus_table(spark, folder, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve the top 50 documents for each benchmark item by lexical search."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return lexical_search.rank_documents(docs, benchmark, k=50)


def _documents_with_fold(
    spark: SparkSession, folder: str, fold: int, n_folds: int
) -> DataFrame:
    docs = read_corpus_table(spark, folder, "documents")
    return docs.withColumn("held_out", in_fold(fold, n_folds))
