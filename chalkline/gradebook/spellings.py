"""Entity resolution for manually entered student names within a section.

A typo replaces a student's canonical spelling on a sheet, so two spellings can match only if they
never appear on the same sheet. Candidates are then scored on edit distance and row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, is_in
from chalkline.functions.text import normalize_name
from chalkline.gradebook.book import ASSESSMENT_LABELS, STUDENT_KEY, TOTALS_LABEL
from chalkline.operators.fuzzy import find_fuzzy_matches
from chalkline.operators.rows import first_per_key
from chalkline.sources.workspace import materialize

MAX_TYPOS = 2

_LABEL_SPELLINGS = [
    label.lower() for label in (*ASSESSMENT_LABELS, TOTALS_LABEL, "Average")
]
_SPELLING_KEY = ["section_id", "text"]


def normalize_spelling(name_expr: str) -> str:
    """Build an expression that normalizes a raw name and reorders "last, first" to "first last"."""
    return f"regexp_replace({normalize_name(name_expr)}, {literal('^([^,]+?) ?, ?([^,]+)$')}, '$2 $1')"


def is_student_name(spelling_expr: str) -> str:
    """Build a predicate that a normalized spelling is neither blank nor a metadata row label."""
    return f"NOT {is_in(spelling_expr, ['', *_LABEL_SPELLINGS])}"


def sheet_bitmask_aggs(n_sheets: int) -> list[str]:
    """Build aggregates that set one bit per ``sheet_no``, avoiding the sort a set aggregate needs."""
    bit_expr = "shiftleft(1L, sheet_no % 64)"
    return [
        f"bit_or(IF(sheet_no DIV 64 = {word_idx}, {bit_expr}, 0L))"
        for word_idx in _bitmask_word_indices(n_sheets)
    ]


def resolve_canonical_names(df: DataFrame, n_sheets: int) -> DataFrame:
    """Map each raw name to its canonical spelling, ``known_as``, which is null for non-students.

    ``df`` has a ``row_no`` and, for the ``n_sheets`` graded sheets, a ``sheet_no``. Duplicate rows
    do not affect the result. ``is_doubtful`` flags borderline cases, where slightly different
    evidence would have changed the match decision.
    """
    raw_names = df.where("student_name IS NOT NULL").groupBy(*STUDENT_KEY)
    bitmask_expr = array(sheet_bitmask_aggs(n_sheets))
    raw_names = raw_names.agg(
        *agg_columns(bits=bitmask_expr, top="DOUBLE(min(row_no))", bottom="max(row_no)")
    )
    raw_names = materialize(
        raw_names.selectExpr("*", *alias_exprs(text=normalize_spelling("student_name")))
    )
    is_label = is_in("text", _LABEL_SPELLINGS)

    students_df = raw_names.where(is_student_name("text"))
    spellings_df = _merge_bitmasks(
        students_df, "text", n_sheets, top="min(top)", bottom="max(bottom)"
    )
    spellings_df = _resolve_typos(materialize(spellings_df), n_sheets)
    canonical_df = materialize(_merge_bitmasks(spellings_df, "usual", n_sheets))
    full_names_df = _match_partial_names(
        _with_sheet_numbers(canonical_df, n_sheets), n_sheets
    )
    resolved_df = spellings_df.join(
        full_names_df, ["section_id", "usual"], "left"
    ).selectExpr(
        *_SPELLING_KEY,
        *alias_exprs(
            known_as="coalesce(full_name, usual)",
            matched_by="nvl2(full_name, 'short_form', IF(usual = text, 'spelling', 'typo'))",
        ),
        "is_doubtful",
    )
    return raw_names.join(resolved_df, _SPELLING_KEY, "left").selectExpr(
        *STUDENT_KEY,
        *alias_exprs(is_label=is_label),
        "known_as",
        "matched_by",
        "is_doubtful",
    )


def _bitmask_word_indices(n_sheets: int) -> range:
    return range(n_sheets // 64 + 1)


def _merge_bitmasks(
    names_df: DataFrame, spelling_col: str, n_sheets: int, **extra_aggs: str
) -> DataFrame:
    """Merge the sheet bitmasks (``bits``) with bitwise OR, grouped by section and ``spelling_col``."""
    bitmask_expr = array(
        f"bit_or(bits[{word_idx}])" for word_idx in _bitmask_word_indices(n_sheets)
    )
    return names_df.groupBy("section_id", spelling_col).agg(
        *agg_columns(bits=bitmask_expr, **extra_aggs)
    )


def _with_sheet_numbers(names_df: DataFrame, n_sheets: int) -> DataFrame:
    """Add a ``sheets`` array of the sheet numbers decoded from the ``bits`` bitmask."""
    is_set = "sheet -> bit_get(bits[INT(sheet DIV 64)], sheet % 64) = 1"
    return names_df.selectExpr(
        "*", f"filter(sequence(0, {n_sheets - 1}), {is_set}) AS sheets"
    )


def _resolve_typos(spellings_df: DataFrame, n_sheets: int) -> DataFrame:
    """Add each spelling's canonical form (``usual``), resolving typo matches transitively."""
    candidates_df = _find_typo_candidates(
        _with_sheet_numbers(spellings_df, n_sheets), n_sheets
    )
    best_matches_df = first_per_key(
        candidates_df, _SPELLING_KEY, ["evidence DESC", "rows_apart", "target"]
    )
    resolved_df = spellings_df.join(best_matches_df, _SPELLING_KEY, "left").selectExpr(
        *_SPELLING_KEY,
        "bits",
        *alias_exprs(
            usual="IF(evidence > 0, target, text)", is_doubtful="evidence IN (0, 1)"
        ),
    )
    while True:
        resolved_df = materialize(resolved_df)
        next_hop_df = resolved_df.where("usual != text")
        next_hop_df = next_hop_df.selectExpr(
            "section_id", "text AS usual", "usual AS further"
        )
        joined_df = resolved_df.join(next_hop_df, ["section_id", "usual"], "left")
        if joined_df.where("further IS NOT NULL").isEmpty():
            return resolved_df
        resolved_df = joined_df.selectExpr(
            "* EXCEPT (usual, further)", "coalesce(further, usual) AS usual"
        )


def _find_typo_candidates(spellings_df: DataFrame, n_sheets: int) -> DataFrame:
    """Pair each spelling with similar, higher-priority spellings and score the typo ``evidence``.

    Priority goes to the spelling on the most sheets, then the earliest sheet, then alphabetically.
    Edit distance 1 scores 2 and distance 2 scores 1. A similar row position adds 1. Appearing on
    multiple sheets subtracts 1, since typos rarely repeat. A shared sheet gives a score of 0 or less.

    Negative scores do not affect the result, and two shared sheets always score below 0. A spelling
    is therefore skipped as a probe if it is on so many sheets that it must share at least two with
    every higher-priority spelling.
    """
    roles_expr = (
        f"IF(2 * size(sheets) - {n_sheets} >= 2, array(true), array(true, false))"
    )
    match_input_df = spellings_df.selectExpr(
        *_SPELLING_KEY, f"explode({roles_expr}) AS is_target"
    )
    pairs_df = find_fuzzy_matches(match_input_df, ["section_id"], MAX_TYPOS).where(
        "distance > 0"
    )
    priority_expr = (
        "struct(-size(sheets) AS rarity, array_min(sheets) AS since, text) AS standing"
    )
    for role, struct_col in (("probe", "own"), ("target", "other")):
        feature_exprs = alias_exprs(
            **{
                role: "text",
                struct_col: f"struct({priority_expr}, sheets, top, bottom)",
            }
        )
        pairs_df = pairs_df.join(
            spellings_df.selectExpr("section_id", *feature_exprs), ["section_id", role]
        )

    # Each absent student shifts later rows up by one, so the tolerance grows with the row number.
    is_similar_position = "rows_apart <= 1 + 0.03 * abs(own.top)"
    typo_score_expr = (
        f"3 - distance + INT({is_similar_position}) - INT(size(own.sheets) > 1)"
    )
    return (
        pairs_df.where("other.standing < own.standing")
        .selectExpr(
            "*",
            "greatest(own.top - other.bottom, other.top - own.bottom, 0) AS rows_apart",
            "size(array_intersect(own.sheets, other.sheets)) AS n_shared",
        )
        .selectExpr(
            "section_id",
            "probe AS text",
            "target",
            "rows_apart",
            f"IF(n_shared > 0, 2 - distance - n_shared, {typo_score_expr}) AS evidence",
        )
    )


def _match_partial_names(students_df: DataFrame, n_sheets: int) -> DataFrame:
    """Match single-word names to full names by first or last name.

    A match requires exactly one candidate student missing from the sheets where the word appears.
    Candidates are aggregated to their min and max full name to avoid join fan-out on common names.
    """
    missing_sheets_expr = (
        f"explode(array_except(sequence(0, {n_sheets - 1}), sheets)) AS sheet_no"
    )
    name_parts_expr = array(
        f"substring_index(full_name, ' ', {position})" for position in (1, -1)
    )
    candidates_df = (
        students_df.where("contains(usual, ' ') AND size(sheets) > 0")
        .selectExpr("section_id", "usual AS full_name", missing_sheets_expr)
        .selectExpr("*", f"explode({name_parts_expr}) AS usual")
        .groupBy("section_id", "usual", "sheet_no")
        .agg(*agg_columns(lowest="min(full_name)", highest="max(full_name)"))
    )
    is_unique = "min(lowest) = max(highest) AND count(*) = max(size(sheets))"
    return (
        students_df.where("NOT contains(usual, ' ')")
        .selectExpr("*", "explode(sheets) AS sheet_no")
        .join(candidates_df, ["section_id", "usual", "sheet_no"])
        .groupBy("section_id", "usual")
        .agg(*agg_columns(full_name="min(lowest)", is_unique=is_unique))
        .where("is_unique")
        .drop("is_unique")
    )
