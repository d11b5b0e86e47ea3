"""Unsupervised quality filtering: reject texts that are outliers for their language and source.

Two fixed rules remove texts that are too short or too repetitive. Each remaining text is represented
by a vector of variance-stabilized statistics. A robust centre and covariance are estimated for each
language and source, and texts with an extreme Mahalanobis distance are rejected. The baseline is
therefore learned from the data: symbols may be common in one source, and long words in one
language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from chalkline.functions.sql import array, literal, alias_exprs
from chalkline.llm import arrays, frames, robust_scatter, tasks, words
from chalkline.llm.robust_scatter import ESTIMATE_WEIGHT, McdConfig

REPEAT_WINDOW = 5

# Character classes to count, keyed by output column name.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_marks": b".,;:!?",
}
COUNTS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _arcsine_share(numerator: str, denominator: str, smoothing: int) -> str:
    """Build SQL for an arcsine-transformed ratio. ``smoothing`` reduces noise in short texts."""
    return f"asin(sqrt({numerator} / ({denominator} + {smoothing})))"


# Maps each statistic's SQL to its noise floor, below which differences are not meaningful.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    _arcsine_share("n_symbols", "word_chars", 100): 0.04,
    _arcsine_share("n_capitals", "word_chars", 100): 0.05,
    _arcsine_share("n_digits", "word_chars", 100): 0.08,
    _arcsine_share("n_marks", "word_chars", 100): 0.04,
    _arcsine_share("n_dup_lines", "n_lines", 10): 0.12,
    _arcsine_share("n_repeat_words", "n_words", 20): 0.12,
}


@dataclass(frozen=True)
class Rules:
    """Thresholds for the two fixed rules and for outlier detection.

    ``false_alarms`` sets the distance threshold: it is the false positive rate for normally
    distributed vectors. A group needs at least ``min_texts`` distinct vectors to get an estimate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarms: float = 1e-6
    min_texts: int = 50
    mcd: McdConfig = McdConfig(noise=tuple(STATISTICS.values()))


def apply_quality_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Evaluate each row of ``docs``, which must have ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id``, the text's ``digest``, its ``COUNTS``, ``base_failed`` (a fixed rule failed),
    the Mahalanobis ``distance`` and a ``kept`` flag. Estimates are fitted on all texts that pass the
    fixed rules. A source with too few such texts in a language falls back to the estimate for the
    whole language. If the language also has too few, or a fixed rule failed, the distance is null
    and only the fixed rules apply.

    Null and empty texts have no words and fail. A null language or source is treated as its own
    value. The distance threshold is inclusive. Duplicate rows are preserved but count once in an
    estimate. Empty input gives empty output, and extra columns are ignored. Each text is processed
    whole, using about 20 times its size in memory.
    """
    counts_schema = ", ".join(f"{name} bigint" for name in COUNTS)
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    counts = docs.select("doc_id", frames.text_digest(), "text", "lang", "source")
    counts = tasks.with_text_columns(counts, text_counts, counts_schema).selectExpr(
        *("doc_id", "digest", *COUNTS),
        *alias_exprs(
            base_failed=f"n_words < {max(rules.min_words, 1)} OR {is_repetitive}",
            own_group="xxhash64(lang IS NULL, lang, source IS NULL, source)",
            wider_group="xxhash64(lang IS NULL, lang)",
        ),
    )
    vector_expr = (
        f"IF(base_failed, NULL, CAST({array(STATISTICS)} AS ARRAY<FLOAT>)) AS vector"
    )
    features = frames.materialize(counts, "text-counts").selectExpr("*", vector_expr)
    points = features.where("NOT base_failed")
    points = points.selectExpr(
        "explode(array(own_group, wider_group)) AS group", "vector"
    )
    estimates = robust_scatter.fit_groups(points, rules.mcd, rules.min_texts)

    features = features.withColumn("squared", lit(None).cast("double"))
    for group_col in ("own_group", "wider_group"):
        group_estimates = estimates.withColumnRenamed("group", group_col)
        features = frames.look_up(
            features,
            group_estimates,
            [group_col],
            spread_by="doc_id",
            how="left",
            row_weight=ESTIMATE_WEIGHT,
        )
        sq_distance = coalesce(
            "squared", robust_scatter.squared_distance(len(STATISTICS))
        )
        features = features.withColumn("squared", sq_distance).drop("estimate")
    threshold = literal(
        robust_scatter.chi_squared_quantile(1 - rules.false_alarms, len(STATISTICS))
    )
    return features.selectExpr(
        *("doc_id", "digest", *COUNTS, "base_failed"),
        *alias_exprs(
            distance="sqrt(squared)",
            kept=f"NOT base_failed AND ifnull(squared, 0) <= {threshold}",
        ),
    )


def drop_outliers(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``apply_quality_rules``."""
    rejected = (
        apply_quality_rules(docs, rules).where("NOT kept").select("doc_id", "digest")
    )
    return frames.filter_documents(
        docs, frames.materialize(rejected, "outliers"), "left_anti"
    )


def text_counts(texts: pa.Array) -> pa.Array:
    """Compute ``COUNTS`` for each text. Words are split on ASCII whitespace and are case-sensitive.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line. A word counts
    as repeated if it is part of a ``REPEAT_WINDOW``-word n-gram that occurs more than once in the text.
    """
    tokens = words.split_on_whitespace(texts, keep_case=True)
    data, offsets = arrays.utf8_buffers(texts)

    def count_per_text(
        positions: np.ndarray, bounds: np.ndarray = offsets
    ) -> np.ndarray:
        return np.diff(np.searchsorted(positions, bounds))

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(
        [*_CHARACTER_CLASSES.values(), range(0x80, 0xC0)], start=1
    ):
        class_lookup[list(characters)] = class_id
    class_ids = class_lookup[data]
    match_idx = np.flatnonzero(class_ids != 0)
    *class_counts, continuation_bytes = (
        count_per_text(match_idx[class_ids[match_idx] == class_id])
        for class_id in range(1, len(_CHARACTER_CLASSES) + 2)
    )
    n_lines, n_distinct_lines = _count_lines(texts, tokens)
    return tasks.to_struct_array(
        n_words=np.diff(tokens.offsets),
        word_chars=arrays.segment_sums(tokens.ends - tokens.starts, tokens.offsets)
        - continuation_bytes,
        **dict(zip(_CHARACTER_CLASSES, class_counts, strict=True)),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=count_per_text(_find_repeated_words(tokens), tokens.offsets),
    )


def _count_lines(texts: pa.Array, tokens: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = words.split_lines(texts)
    has_word = tokens.starts.searchsorted(lines.starts) < tokens.starts.searchsorted(
        lines.ends
    )
    text_ids, (_, line_ids) = arrays.segment_ids(lines.offsets), words.distinct(
        lines.strings()
    )
    distinct_line_text_ids = np.unique((text_ids << 32 | line_ids)[has_word]) >> 32
    return tuple(
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids[has_word], distinct_line_text_ids)
    )


def _find_repeated_words(tokens: words.Words) -> np.ndarray:
    """Return the indices of words in repeated n-grams. Hash matches are verified word by word."""
    word_keys = (
        arrays.segment_ids(tokens.offsets) << 32 | words.distinct(tokens.strings())[1]
    )
    # A window spanning two texts never matches, because each word key includes its text id.
    hashes = arrays.window_hashes(word_keys, REPEAT_WINDOW)
    order = arrays.argsort_hashes(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    left = order[hash_matches]
    right = order[hash_matches + 1]
    for shift in range(REPEAT_WINDOW):
        is_equal = word_keys[left + shift] == word_keys[right + shift]
        left, right = left[is_equal], right[is_equal]
    is_repeat = np.zeros(len(word_keys), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeat[left + shift] = is_repeat[right + shift] = True
    return np.flatnonzero(is_repeat)
