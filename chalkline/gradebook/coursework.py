"""Coursework grades, and the rule that forgives low first-term scores.

Some scores are forgivable: early classwork, and the lowest homework of each cycle. A pass drops all
of them that lie below the student's mean. That raises the mean, so passes repeat until one drops
nothing. What remains are the highest forgivable scores, down to the first that would lower the
mean, so grading finds them in one sweep. Only the audits replay the passes. Either way it all
happens within the student's row: no job loops and nothing is shuffled twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.numeric import is_below
from chalkline.functions.scores import strict_mean, zero_if_missing
from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, struct
from chalkline.gradebook import sheets
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.gradebook.syllabus import REVIEW_CYCLE, SheetItem

_QUARTERS = (1, 2)
_NO_DROP_THRESHOLD = "double('-infinity')"


def aggregate_coursework(book: Gradebook) -> DataFrame:
    """Each student's pooled ``scores`` with what the drop rule needs, and its ``final_mean``.

    For the periods ``q1``, ``q2`` and ``ytd``, ``<period>_forgivable`` holds the forgivable scores,
    while ``<period>_total`` and ``<period>_n`` sum and count the others.
    """
    items = sheets.coursework_items(book)
    tallies, counts = {}, {}
    for quarter in _QUARTERS:
        places, pools = _indices_in_quarters(items, quarter), _drop_pools(
            book, [quarter]
        )
        lowest = f"CAST({array(map(_min_score, pools))} AS ARRAY<DOUBLE>)"
        present = [f"IF(scores[{place}] IS NULL, 0, 1)" for place in places]
        tallies[f"q{quarter}_forgivable"] = f"array_compact({lowest})"
        tallies[f"q{quarter}_total"] = _sum_without_lowest(places, pools)
        tallies[f"q{quarter}_scored"] = " + ".join(["0", *present])
        counts[f"q{quarter}_n"] = f"q{quarter}_scored - size(q{quarter}_forgivable)"
    whole_term = {
        "ytd_forgivable": "sort_array(concat(q1_forgivable, q2_forgivable), false)",
        "ytd_total": "q1_total + q2_total",
        "ytd_n": " + ".join(counts.values()),
    }
    return (
        sheets.coursework_scores(book)
        .selectExpr("*", *alias_exprs(**tallies))
        .selectExpr("*", *alias_exprs(**counts, **whole_term))
        .selectExpr("*", *alias_exprs(final_mean=_mean_after_optimal_drops()))
    )


def mean_after_drops(period: str, policy: Policy = CURRENT_POLICY) -> str:
    """Over ``tallied_coursework``: the mean of the scores that the policy keeps in a period."""
    if not policy.drop_coursework:
        return _mean_after_threshold_drops(period, _NO_DROP_THRESHOLD)
    return (
        "final_mean"
        if period == "ytd"
        else _mean_after_threshold_drops(period, "final_mean")
    )


def term1_coursework(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Each student's mean of kept classwork and homework, for the first term and by quarter."""
    means = {
        f"{period}_cwhw": mean_after_drops(period, policy)
        for period in ("ytd", "q1", "q2")
    }
    return aggregate_coursework(book).selectExpr(*STUDENT_KEY, *alias_exprs(**means))


def term2_coursework(book: Gradebook) -> DataFrame:
    """Each student's mean of chapter homework, for the second term and by quarter."""
    chapters = book.chapters()

    def mean(places: Sequence[int]) -> str:
        return strict_mean({f"scores[{place}]": 1.0 for place in places})

    return sheets.chapter_scores(book, counted_only=True).selectExpr(
        *STUDENT_KEY,
        *alias_exprs(
            sem2_cwhw=mean(range(len(chapters))),
            q3_cwhw=mean(_indices_in_quarters(chapters, 3)),
            q4_cwhw=mean(_indices_in_quarters(chapters, 4)),
        ),
    )


def rank_homework(book: Gradebook) -> DataFrame:
    """Each first-term homework cell with its rank in the student's cycle, lowest score first."""
    items = book.items("homework", term=1)
    cycle = f"PARTITION BY {', '.join(STUDENT_KEY)}, cycle_no ORDER BY score NULLS LAST, place"
    return (
        sheets.deduplicate_student_rows(sheets.homework_scores(book))
        .selectExpr(*STUDENT_KEY, "posexplode(scores) AS (place, score)")
        .selectExpr("*", *alias_exprs(cycle_no=sheets.item_field(items, "cycle_no")))
        .selectExpr(
            *STUDENT_KEY,
            *alias_exprs(item=sheets.item_field(items, "column")),
            "cycle_no",
            "score",
            *alias_exprs(cycle_rank=f"row_number() OVER ({cycle})"),
        )
    )


def flag_lowest(book: Gradebook) -> DataFrame:
    """The ranked homework, marking the cell of each cycle that may be forgiven."""
    droppable = f"cycle_rank = 1 AND cycle_no != {REVIEW_CYCLE}"
    return rank_homework(book).selectExpr("*", *alias_exprs(droppable=droppable))


def explain_drops(book: Gradebook) -> DataFrame:
    """Each forgivable score with the pass that dropped it, if any, and the mean it was held to."""
    items = sheets.coursework_items(book)
    pools = f"CAST({literal(_drop_pools(book))} AS ARRAY<ARRAY<INT>>)"
    lower = (
        "IF(scores[lowest] IS NULL OR scores[place] < scores[lowest], place, lowest)"
    )
    lowest_places = (
        f"transform({pools}, pool -> reduce(pool, pool[0], (lowest, place) -> {lower}))"
    )
    cells = (
        f"transform({lowest_places}, at -> {struct(place='at', score='scores[at]')})"
    )
    survived = f"size(filter(pass_means, mean -> NOT {is_below('score', 'mean')}))"
    return (
        aggregate_coursework(book)
        .selectExpr(*STUDENT_KEY, "scores", *alias_exprs(pass_means=_pass_means()))
        .selectExpr(*STUDENT_KEY, "pass_means", f"inline_outer({cells})")
        .where("score IS NOT NULL")
        .selectExpr("*", *alias_exprs(survived=survived))
        .selectExpr(
            *STUDENT_KEY,
            *alias_exprs(
                sheet_kind=sheets.item_field(items, "sheet_kind"),
                item=sheets.item_field(items, "column"),
                score="score",
                drop_pass="IF(survived < size(pass_means), survived + 1, NULL)",
                compared_mean="pass_means[least(survived, size(pass_means) - 1)]",
            ),
        )
    )


def convergence_by_pass(book: Gradebook) -> DataFrame:
    """Per section and pass, up to the first that drops nothing: what left and the mean after it."""
    passes = (
        f"IF(pass_means[0] IS NULL, NULL, sequence(1, {len(_drop_pools(book)) + 1}))"
    )
    newly_gone = "get(gone, pass_no - 1) - coalesce(get(gone, pass_no - 2), 0)"
    student_passes = (
        aggregate_coursework(book)
        .selectExpr("*", *alias_exprs(pass_means=_pass_means()))
        .selectExpr(
            "section_id",
            "pass_means",
            *alias_exprs(gone=_count_below_means("pass_means")),
        )
        .selectExpr("*", f"explode({passes}) AS pass_no")
        .selectExpr(
            "section_id",
            "pass_no",
            *alias_exprs(
                is_needed="pass_no <= size(pass_means)",
                n_dropped=f"coalesce({newly_gone}, 0)",
                mean_after="pass_means[least(pass_no, size(pass_means) - 1)]",
            ),
        )
    )
    by_pass = student_passes.groupBy("section_id", "pass_no").agg(
        *agg_columns(
            n_students="count(*)",
            n_stable="count_if(n_dropped = 0)",
            n_dropped="sum(n_dropped)",
            mean_after="avg(mean_after)",
            is_needed="max(is_needed)",
        )
    )
    return by_pass.where("is_needed").drop("is_needed")


def check_convergence(book: Gradebook) -> DataFrame:
    """One row: the students with a score, and those whom one more pass would leave alone.

    The mean for that pass is taken afresh from the kept scores, so equal counts confirm the sweep.
    """
    both_means = array(["final_mean", _mean_after_threshold_drops("ytd", "final_mean")])
    students = aggregate_coursework(book).selectExpr(
        "*", *alias_exprs(gone=_count_below_means(both_means))
    )
    n_stable = "count(final_mean) FILTER (WHERE gone[0] = gone[1])"
    return students.agg(*agg_columns(n_students="count(final_mean)", n_stable=n_stable))


def _indices_in_quarters(items: Sequence[SheetItem], *quarters: int) -> list[int]:
    return [place for place, item in enumerate(items) if item.quarter_no in quarters]


def _drop_pools(
    book: Gradebook, quarters: Sequence[int] = _QUARTERS
) -> list[list[int]]:
    """Sets of positions whose lowest score is forgivable; a class day is a set of its own."""
    items = sheets.coursework_items(book)
    class_days, cycles = [], defaultdict(list)
    for place in _indices_in_quarters(items, *quarters):
        item = items[place]
        if item.sheet_kind == "classwork" and book.syllabus.forgives_classwork(item):
            class_days.append([place])
        elif item.sheet_kind == "homework" and item.cycle_no != REVIEW_CYCLE:
            cycles[item.cycle_no].append(place)
    return [*class_days, *cycles.values()]


def _min_score(places: Sequence[int]) -> str:
    scores = [f"scores[{place}]" for place in places]
    return f"least({', '.join(scores)})" if len(scores) > 1 else scores[0]


def _sum_without_lowest(places: Sequence[int], pools: Sequence[Sequence[int]]) -> str:
    """The sum of the scores but each pool's lowest, written out because lambdas are not compiled.

    Each later score of a pool meets the lowest so far, and the higher of the two is added. Since
    nothing is subtracted, a wild entry that is forgiven leaves no rounding error behind.
    """
    pooled = {place for pool in pools for place in pool}
    terms = [
        zero_if_missing(f"scores[{place}]") for place in places if place not in pooled
    ]
    for pool in pools:
        for n_earlier, place in enumerate(pool[1:], start=1):
            score = f"scores[{place}]"
            low = _min_score(pool[:n_earlier])
            terms.append(f"IF({score} + {low} IS NULL, 0D, greatest({score}, {low}))")
    return " + ".join(["0D", *terms])


def _mean_after_optimal_drops() -> str:
    """Take in the forgivable scores, highest first, as long as they do not lower the mean."""
    lowers_it = is_below("score", "(kept.total + score) / (kept.n + 1)")
    with_score = struct(total="kept.total + score", n="kept.n + 1")
    return f"""reduce(
        ytd_forgivable,
        {struct(total="ytd_total", n="ytd_n")},
        (kept, score) -> IF({lowers_it}, kept, {with_score}),
        kept -> try_divide(kept.total, kept.n)
    )"""


def _mean_after_threshold_drops(period: str, bar: str) -> str:
    """A period's mean once the forgivable scores below ``bar`` are gone.

    The bar travels in the accumulator, as an expression inside the lambda would run once per score.
    """
    with_score = struct(total="kept.total + score", n="kept.n + 1", bar="kept.bar")
    return f"""reduce(
        {period}_forgivable,
        {struct(total=f"{period}_total", n=f"{period}_n", bar=bar)},
        (kept, score) -> IF({is_below("score", "kept.bar")}, kept, {with_score}),
        kept -> try_divide(kept.total, kept.n)
    )"""


def _pass_means() -> str:
    """The mean that each pass compares with, the last being the final mean.

    Each pass but the last drops a score, so one step per forgivable score is always enough.
    """
    latest = "element_at(means, -1)"
    is_settled = f"{latest} <=> try_element_at(means, -2)"
    one_more = f"array_append(means, {_mean_after_threshold_drops('ytd', latest)})"
    return f"""array_distinct(reduce(
        ytd_forgivable,
        array({_mean_after_threshold_drops("ytd", _NO_DROP_THRESHOLD)}),
        (means, step) -> IF({is_settled}, means, {one_more})
    ))"""


def _count_below_means(means: str) -> str:
    n_below = f"size(filter(ytd_forgivable, score -> {is_below('score', 'mean')}))"
    return f"transform({means}, mean -> {n_below})"
