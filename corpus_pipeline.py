"""Filter, deduplicate, decontaminate and encode raw documents into training tokens.

Each stage takes a session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All but the last stage filter rows without modifying them. Null
text is treated as empty, which the quality stage rejects. Text is never truncated. A score of
exactly 0.5 fails the toxicity filter but passes the quality filter. Deduplication keeps the
near-duplicate with the smallest id (nulls last) and one copy of any duplicate row. Extra columns
pass through the filters and are dropped during encoding. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from chalkline.llm import (
    decontamination,
    near_duplicates,
    piece_codec,
    quality,
    toxicity,
)
from chalkline.llm.frames import read_corpus_table
from chalkline.llm.resuming import run_stages
from chalkline.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any documents it flags."""
    model = toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents based on their text and on others of the same source and language."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return quality.drop_low_quality(docs, labels, host="source", path="lang")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and flag whether the round trip is lossless."""
    return piece_codec.round_trip(docs).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each as Parquet in the shared directory.

    A restarted run with the same input files and shared directory skips completed stages.
    """
    stages = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    input_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    return run_stages(
        read_corpus_table(spark, sf_dir, "documents"), stages, input_paths
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
