"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from chalkline.llm.frames import MAX_BROADCAST_ROWS_CONF
from chalkline.llm.pieces import Vocabulary, default_model_path
from chalkline.session import MAX_GROUP_ROWS
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, edge_case_rows


@pytest.fixture(scope="session")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Edge-case documents, with extra columns whose names collide with those operators use."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    docs_df = spark.createDataFrame(edge_case_rows(), DOCUMENT_SCHEMA).coalesce(2)
    docs_df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame) -> DataFrame:
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def sprawling(spark: SparkSession) -> SparkSession:
    """A session with broadcasts disabled, a low hot-key threshold and small Arrow batches."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_CONF, "0")
    session.conf.set(MAX_GROUP_ROWS, "2")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
