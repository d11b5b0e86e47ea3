"""Entity resolution for student names, covering misspellings, namesakes and retakes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.sql import (
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
    recode,
)
from chalkline.functions.text import normalize_name
from chalkline.gradebook.assessments import filter_student_rows
from chalkline.gradebook.audits import SHEET_KINDS, SHEET_ROW_KEY, keyed_sheet_rows
from chalkline.gradebook.book import (
    IS_SHEET_STUDENT,
    IS_TOTALS_ROW,
    STUDENT_KEY,
    Gradebook,
)
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.gradebook.reports import year_grades
from chalkline.gradebook.spellings import (
    MAX_TYPOS,
    resolve_canonical_names,
    is_student_name,
    sheet_bitmask_aggs,
    normalize_spelling,
)
from chalkline.operators import ordered
from chalkline.operators.fuzzy import find_fuzzy_matches
from chalkline.operators.joins import join_hot_salted, join_salted
from chalkline.operators.rows import first_per_key, union_by_name
from chalkline.operators.sieve import split_by_bloom_filter
from chalkline.session import run_concurrently
from chalkline.sources.workspace import materialize_parquet, materialize

_COURSEWORK = ("classwork", "homework")
_NAME_KEY = ("section_id", "known_as")
_STUDENT_ID = "md5(concat(section_id, '/', namesake_no, '/', known_as))"
_NAMESAKE_DEFAULTS = ("1 AS namesake_no", "false AS is_uncertain")


def find_name_variants(book: Gradebook, max_typos: int = MAX_TYPOS) -> DataFrame:
    """Fuzzy-match each name not on its section's roster to the closest roster name, if any."""
    on_roster = f"max(tab = {literal(book.catalog.first(1, 'quiz').tab)})"
    names = filter_student_rows(book.assessment_rows, list(book.catalog)).groupBy(
        *STUDENT_KEY
    )
    names = names.agg(*agg_columns(on_roster=on_roster))
    names = materialize(
        names.selectExpr("*", *alias_exprs(text=normalize_name("student_name")))
    )

    roster = names.where("on_roster").selectExpr(
        "section_id", "text AS target", "student_name AS roster_name"
    )
    unmatched_names = names.where("NOT on_roster").selectExpr(
        *STUDENT_KEY, "text AS probe"
    )
    spellings = names.groupBy("section_id", "text").agg(
        *agg_columns(is_target="max(on_roster)")
    )
    exact_candidates = unmatched_names.selectExpr(
        "section_id", "probe", "probe AS target", "0 AS distance"
    )
    candidates = find_fuzzy_matches(spellings, ["section_id"], max_typos).unionByName(
        exact_candidates.distinct()
    )

    deduplicated_roster = first_per_key(
        roster, ["section_id", "target"], ["roster_name"]
    )
    matches = candidates.join(deduplicated_roster, ["section_id", "target"])
    best_matches = first_per_key(
        matches, ["section_id", "probe"], ["distance", "roster_name"]
    )
    return unmatched_names.join(
        best_matches, ["section_id", "probe"], "left"
    ).selectExpr(*STUDENT_KEY, "roster_name", "distance AS edit_distance")


def assign_student_ids(book: Gradebook) -> DataFrame:
    """Return every sheet row with its resolved ``student_id``.

    ``row_role`` is ``entry`` for a student's primary row, ``retake`` for an additional row on the
    same tab, and ``label`` or ``unnamed`` for non-student rows. ``known_as`` is the canonical name
    and ``namesake_no`` distinguishes students who share it. The ID is a hash of these two and the
    section, so it is stable across runs and as sheets are added. ``matched_by`` gives the match
    type: ``spelling``, ``typo`` or ``short_form``. ``is_uncertain`` flags ambiguous matches: a typo
    that could be another student, a row that could be a retake or a namesake, or a row assigned to
    the namesake with the nearest average row position.
    """
    n_sheets = len(book.catalog.assessments) + len(_COURSEWORK)
    rows = _with_canonical_names(_union_sheet_rows(book), n_sheets)

    # Most names appear at most once per sheet. Only rows with repeated names need sorting.
    unique_rows, repeated_rows = _split_unique_and_repeated(
        rows.where("known_as IS NOT NULL"), n_sheets
    )
    sheet_key = ["section_id", "sheet_no"]
    first_rows = repeated_rows.groupBy(*sheet_key, "known_as").agg(
        *agg_columns(row_no="min(row_no)")
    )
    list_ends = (
        union_by_name([unique_rows, first_rows])
        .groupBy(*sheet_key)
        .agg(*agg_columns(list_end="max(row_no)"))
    )
    repeated_rows = join_salted(
        repeated_rows, list_ends, sheet_key, spread_by="row_no", how="left"
    )
    resolved = [
        rows.where("known_as IS NULL"),
        unique_rows.selectExpr("*", *_NAMESAKE_DEFAULTS),
        _disambiguate_repeated_names(materialize(repeated_rows)),
    ]

    role_rules = {
        "retake": "is_retake",
        "entry": "known_as IS NOT NULL",
        "label": "is_label",
    }
    return union_by_name(resolved).selectExpr(
        *SHEET_ROW_KEY,
        "student_name",
        *alias_exprs(
            student_id=_STUDENT_ID,
            row_role=first_matching_label(role_rules, otherwise="unnamed"),
        ),
        "known_as",
        "namesake_no",
        "matched_by",
        "is_uncertain OR is_doubtful IS TRUE AS is_uncertain",
    )


def year_grades_by_id(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute year grades using the IDs from ``assign_student_ids`` instead of exact names.

    Scores entered under a misspelt name are included, and namesakes are graded separately. A name
    on an exception list applies to every student entered under that name.
    """
    # Students are graded under an alias, which for most rows is derived from the name. Only
    # misspelt names and additional namesakes need a lookup join.
    ids = assign_student_ids(book).where("known_as IS NOT NULL")
    alias_columns = alias_exprs(
        alias="concat(namesake_no, '/', known_as)",
        is_derived="namesake_no = 1 AND matched_by = 'spelling'",
    )
    ids = materialize_parquet(
        ids.selectExpr(*SHEET_ROW_KEY, "student_name", *alias_columns), "aliases"
    )

    def apply_aliases(kind: str, *drop_columns: str) -> DataFrame:
        alias_lookup = ids.where(f"sheet_kind = {literal(kind)} AND NOT is_derived")
        candidates, unmatched = split_by_bloom_filter(
            keyed_sheet_rows(book, kind), alias_lookup, SHEET_ROW_KEY
        )
        joined = candidates.join(
            alias_lookup.select(*SHEET_ROW_KEY, "alias"), list(SHEET_ROW_KEY), "left"
        )
        normalized_name = normalize_spelling("coalesce(student_name, '')")
        rows = union_by_name([joined, unmatched]).selectExpr(
            "*", *alias_exprs(text=normalized_name)
        )
        derived_alias = f"IF({is_student_name('text')} AND row_no IS NOT NULL, concat('1/', text), NULL)"
        name_expr = f"IF({IS_TOTALS_ROW}, student_name, coalesce(alias, {derived_alias})) AS student_name"
        renamed = rows.selectExpr("* EXCEPT (student_name, alias, text)", name_expr)
        return materialize_parquet(renamed.drop(*drop_columns), f"{kind}-by-alias")

    assessments, classwork, homework = run_concurrently(
        ids.sparkSession,
        lambda: apply_aliases("assessment", "sheet_kind"),
        lambda: apply_aliases("classwork", "sheet_kind", "tab"),
        lambda: apply_aliases("homework", "sheet_kind", "tab"),
    )
    exception_candidates, _ = split_by_bloom_filter(
        ids.select(*STUDENT_KEY, "alias"), book.exceptions, STUDENT_KEY
    )
    exceptions = book.exceptions.distinct().join(
        exception_candidates.distinct(), list(STUDENT_KEY)
    )
    aliased_book = book.replacing(
        assessment_rows=assessments,
        classwork_sheets=classwork,
        homework_sheets=homework,
        student_exceptions=exceptions.selectExpr(
            "section_id", "alias AS student_name", "list_kind"
        ),
    )
    grades = year_grades(aliased_book, policy).where(
        f"section_id IS NOT NULL AND {IS_SHEET_STUDENT}"
    )
    identity_columns = alias_exprs(
        known_as="substr(student_name, instr(student_name, '/') + 1)",
        namesake_no="try_cast(substring_index(student_name, '/', 1) AS INT)",
    )
    return grades.selectExpr("*", *identity_columns).selectExpr(
        "section_id",
        *alias_exprs(student_id=_STUDENT_ID),
        "known_as",
        "namesake_no",
        *(column for column in grades.columns if column not in STUDENT_KEY),
    )


def _union_sheet_rows(book: Gradebook) -> DataFrame:
    """Union all sheet rows, adding ``sheet_no`` in course order (null for ungraded sheets)."""
    tab_indices = {item.tab: item.slot for item in book.catalog}
    coursework_indices = {
        kind: len(tab_indices) + index for index, kind in enumerate(_COURSEWORK)
    }
    sheet_no = recode(
        "sheet_kind", coursework_indices, otherwise=recode("tab", tab_indices)
    )
    rows = union_by_name(
        keyed_sheet_rows(book, kind).selectExpr(*SHEET_ROW_KEY, "student_name")
        for kind in SHEET_KINDS
    )
    return rows.selectExpr("*", *alias_exprs(sheet_no=sheet_no))


def _with_canonical_names(rows: DataFrame, n_sheets: int) -> DataFrame:
    """Deduplicate rows and join them to the output of ``resolve_canonical_names``.

    This is the only step that shuffles all rows.
    """
    named_rows = rows.where("student_name IS NOT NULL")
    unnamed_rows = rows.where("student_name IS NULL")
    canonical_names = resolve_canonical_names(named_rows, n_sheets)
    joined = join_hot_salted(
        named_rows,
        canonical_names,
        STUDENT_KEY,
        spread_by="tab, row_no",
        how="left",
        distinct=True,
    )
    return materialize_parquet(
        union_by_name([joined, unnamed_rows.distinct()]), "known-names"
    )


def _split_unique_and_repeated(
    student_rows: DataFrame, n_sheets: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose name is unique on every tab and those whose name may repeat."""
    n_distinct_sheets = " + ".join(
        f"bit_count({bitmask})" for bitmask in sheet_bitmask_aggs(n_sheets)
    )
    is_repeated = (
        f"count(sheet_no) > {n_distinct_sheets} OR count_if(sheet_no IS NULL) > 1"
    )
    names = student_rows.groupBy(*_NAME_KEY).agg(*agg_columns(is_repeated=is_repeated))
    repeated_names = materialize(names.where("is_repeated"))
    candidates, unmatched = split_by_bloom_filter(
        student_rows, repeated_names, _NAME_KEY
    )
    joined = join_salted(
        candidates, repeated_names, _NAME_KEY, spread_by="tab, row_no", how="left"
    )
    joined = materialize_parquet(joined, "repeated-names")
    return union_by_name(
        [joined.where("is_repeated IS NULL"), unmatched]
    ), joined.where("is_repeated")


def _disambiguate_repeated_names(rows: DataFrame) -> DataFrame:
    """Add ``namesake_no``, ``is_retake`` and ``is_uncertain`` to rows with repeated names.

    Retakes are occasional rows below the class list, whereas namesakes recur within it. Each sheet
    with an additional row adds 1 to the namesake evidence score, or 2 if the row is within the
    list. A score of 3 or more indicates a separate student; scores of 2 and 3 are ambiguous.
    """
    sliced = ordered.has_large_group(rows, _NAME_KEY)
    rows = ordered.with_running_aggregates(
        rows,
        [*_NAME_KEY, "sheet_kind", "tab"],
        ["row_no"],
        sliced=sliced,
        n_above=ordered.sum_before("1"),
        n_on_tab=ordered.group_sum("1"),
    )
    namesake_stats = (
        rows.where("n_above > 0 AND sheet_no IS NOT NULL")
        .groupBy(*_NAME_KEY, "n_above")
        .agg(*agg_columns(evidence="count(*) + count_if(row_no < list_end)"))
        .groupBy(*_NAME_KEY)
        .agg(
            *agg_columns(
                n_students="max(n_above) FILTER (WHERE evidence >= 3) + 1",
                first_close_call="min(n_above) FILTER (WHERE evidence IN (2, 3))",
            )
        )
    )
    rows = join_salted(
        rows, namesake_stats, _NAME_KEY, spread_by="tab, row_no", how="left"
    )
    flag_exprs = alias_exprs(
        is_retake="n_above >= coalesce(n_students, 1)",
        is_doubtful="is_doubtful OR n_above >= first_close_call",
    )
    rows = materialize(rows.selectExpr("* EXCEPT (is_doubtful)", *flag_exprs))
    non_namesakes = rows.where("n_students IS NULL").selectExpr(
        "*", *_NAMESAKE_DEFAULTS
    )
    return union_by_name(
        [
            non_namesakes,
            _match_namesakes_by_position(rows.where("n_students IS NOT NULL"), sliced),
        ]
    )


def _match_namesakes_by_position(rows: DataFrame, sliced: bool) -> DataFrame:
    """Match namesakes by row order on tabs listing all of them, else by nearest mean position."""
    rows = rows.selectExpr("*", "is_retake OR n_on_tab < n_students AS is_uncertain")
    mean_positions = (
        rows.where("NOT is_uncertain")
        .groupBy(*_NAME_KEY, "n_above")
        .agg(*agg_columns(position="avg(row_no)"))
        .selectExpr("*", "struct(position, n_above AS seat_no) AS seat")
    )
    with_neighbors = ordered.with_running_aggregates(
        union_by_name(
            [mean_positions, rows.selectExpr("*", "CAST(row_no AS DOUBLE) AS position")]
        ),
        _NAME_KEY,
        ["position", "sheet_kind", "tab", "n_above"],
        sliced=sliced,
        up=ordered.previous("seat"),
        down=ordered.following("seat"),
    )
    is_next_closer = "up IS NULL OR down.position - position < position - up.position"
    namesake_index = (
        f"IF(is_uncertain, IF({is_next_closer}, down, up).seat_no, n_above)"
    )
    assigned = with_neighbors.where("seat IS NULL").selectExpr(
        *rows.columns, *alias_exprs(seat_no=namesake_index)
    )

    # Number by first appearance so a student's ID is stable when a namesake enrolls later.
    first_appearances = assigned.groupBy(*_NAME_KEY, "seat_no").agg(
        *agg_columns(first_sheet="min(sheet_no)")
    )
    namesake_numbers = ordered.with_running_aggregates(
        first_appearances,
        _NAME_KEY,
        ["first_sheet", "seat_no"],
        sliced=sliced,
        ahead=ordered.sum_before("1"),
    ).selectExpr(*_NAME_KEY, "seat_no", "CAST(ahead + 1 AS INT) AS namesake_no")
    return join_salted(
        assigned, namesake_numbers, [*_NAME_KEY, "seat_no"], spread_by="tab, row_no"
    )
