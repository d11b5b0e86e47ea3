"""Test documents and helpers. All text is synthetic, including toxic and low-quality samples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "score predicted ids matches row digest name label fingerprint n_tokens host _salt"
).split()

SYLLABLES = {
    "ka": "ka ki ku ta ti mo no ra".split(),
    "lö": "lö sch ber ün gen alt eich ß".split(),
    "qué": "qué ll ción os ar ie ña do".split(),
}


def random_text(rng: Random, n_words: int, lang: str = "ka") -> str:
    """Generate synthetic text from words of one to three syllables. Short words repeat most often."""
    syllables = SYLLABLES[lang]
    syllable_counts = rng.choices([1, 2, 3], [1, 3, 4], k=n_words)
    return (
        " ".join("".join(rng.choices(syllables, k=count)) for count in syllable_counts)
        + "."
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = [(i, text, "ka", "web", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate texts and rows."""
    rng = Random(1)
    plain_text = random_text(rng, 40)
    other_lang_text = random_text(rng, 30, "lö")
    texts = [
        None,
        "",
        " \t\n",
        "42 !?",
        "🙂 日本語\x00",
        "x" * 5000,
        random_text(rng, 30_000),
        plain_text,
    ]
    rows = [(i, text, "ka", "web", len(text or "")) for i, text in enumerate(texts)]
    null_combinations = enumerate(
        product(["lö", None], ["mail", None]), start=len(rows)
    )
    rows += [
        (i, other_lang_text, lang, source, None)
        for i, (lang, source) in null_combinations
    ]
    return [*rows, rows[7], rows[7], (None, random_text(rng, 25), "ka", "web", 0)]


def by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping ``doc_id`` to a column's value, or to a tuple for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_rows_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that the result has one row per input document, including duplicates."""
    assert Counter(result_df.select("doc_id").collect()) == Counter(
        docs_df.select("doc_id").collect()
    )
