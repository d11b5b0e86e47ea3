"""Randomized gradebook and market tables covering data quality issues and edge cases.

All names and text are synthetic. Values come from short lists, so that ties, duplicates and
boundary values are common. The data is skewed: one section and one market hold at least a third
of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count, product
from random import Random
from typing import Any

from chalkline.gradebook.syllabus import column_to_header
from chalkline.markets.shocks import DRIVERS
from tests.support.tables import SCORE_COLUMNS_BY_TABLE, CLASS_DAYS, TABS, Rows, Tables

SECTION_SIZES = {2**40: 24, 1: 9, 2: 8, 5: 8, -3: 5, 0: 1}
MARKET_SIZES = {2**40: 30, **dict.fromkeys(range(1, 12), 5), -1: 2, 0: 1}

_NAMES = [
    *map(
        " ".join, product(["Ana", "Bo", "Zoë", "émile"], ["Ash", "Ash-Li", "de", "Ōno"])
    ),
    *(
        "Solo",
        "Mia van Berg",
        "Two  Spaces",
        " Leading",
        "Trailing ",
        "No\N{NO-BREAK SPACE}Break",
    ),
    *("", "NA", "0", 'O\'Quote "Q"', "Back\\ Slash,", "Line\nBreak Er"),
    *("Far \N{GRINNING FACE}", "Wide \N{FULLWIDTH LATIN CAPITAL LETTER A}"),
]
_SCORES = [0.1, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9, 1.0, 1.0, 1.05]
_EDGE_CASE_SCORES = [None, None, 0.0, -0.2, 85.0]
_EDGE_CASE_CELLS = [
    None,
    "NA",
    "late",
    "3,5",
    "NaN",
    "1e1",
    "",
    " 3",
    "3\n",
    ".5",
    "-1",
    "-0",
    "0",
    "٣",
]
_REMARKS = ['said "no", twice', "a\\b\\", "two\r\nlines\n", "", " ", "x" * 9000]


def messy_tables(seed: int) -> Tables:
    """Generate every input table except the catalog, with shuffled and duplicate rows."""
    rng = _RandomDataGenerator(seed)
    rosters = {
        section: rng.sample(_NAMES, size) for section, size in SECTION_SIZES.items()
    }
    return {
        "assessment_rows": rng.redelivered(_assessment_rows(rng, rosters)),
        "classwork_sheets": rng.redelivered(
            _classwork_rows(rng, rosters | {77: ["Only Classwork"]})
        ),
        "homework_sheets": rng.redelivered(
            _generate_homework_sheets(rng, rosters | {78: []})
        ),
        "student_exceptions": rng.redelivered(_generate_exceptions(rng, rosters)),
        "score_edits": rng.redelivered(_generate_edits(rng, rosters)),
        "schedule_points": rng.redelivered(_generate_points(rng)),
        "linear_curves": _generate_curves(rng),
        "market_observations": rng.redelivered(_generate_reports(rng)),
        "market_shocks": rng.redelivered(_generate_shocks(rng)),
        "market_links": rng.redelivered(_generate_market_links(rng)),
        "price_changes": _generate_price_changes(rng),
    }


class _RandomDataGenerator(Random):
    def mostly(
        self,
        typical_values: list[Any],
        edge_cases: list[Any],
        edge_case_rate: float = 0.1,
    ) -> Any:
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def by_size(self, sizes: dict[int, int]) -> int:
        return self.choices(list(sizes), list(sizes.values()))[0]

    def redelivered(self, rows: Rows) -> Rows:
        duplicates = self.choices(rows, k=len(rows) // 10) + [rows[0]] * (
            len(rows) // 5
        )
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def sheet(self, section: int, students: list[str], labels: list[str]) -> Rows:
        present = [name for name in students if self.random() > 0.04]
        names = [*present, *self.sample(present, len(present) // 6), *labels, None]
        self.shuffle(names)
        return [
            {"section_id": section, "row_no": 3 * index, "student_name": name}
            for index, name in enumerate(names)
        ]


def _assessment_rows(rng: _RandomDataGenerator, rosters: dict[int, list[str]]) -> Rows:
    missing_tabs = {(2, TABS[5]), (-3, TABS[8]), (0, TABS[0])}
    return [
        row
        | {
            "tab": tab,
            "points": rng.choice([None, 12.5]),
            "score": rng.mostly(_SCORES, _EDGE_CASE_SCORES, 0.06),
            "remark": rng.mostly([None], _REMARKS),
        }
        for (section, students), tab in product(
            rosters.items(), [*TABS, "classwork", "Old 50%"]
        )
        if (section, tab) not in missing_tabs
        for row in rng.sheet(section, students, ["Total", "Weight", "Multiplier"])
    ]


def _classwork_rows(rng: _RandomDataGenerator, rosters: dict[int, list[str]]) -> Rows:
    rows = []
    for section, students in rosters.items():
        days = rng.sample(CLASS_DAYS, 44)
        for row in rng.sheet(section, students, ["Total Points"]):
            edge_case_rate = rng.choice([0.05, 0.05, 0.3, 0.6, 1])
            edge_cases = (
                [None] if edge_case_rate == 1 else [None, None, None, 0.0, -1.0, 6.0]
            )
            rows.append(
                row
                | {
                    day: rng.mostly([2, 3, 3.5, 4], edge_cases, edge_case_rate)
                    for day in days
                }
            )
    return rows


def _generate_homework_sheets(
    rng: _RandomDataGenerator, rosters: dict[int, list[str]]
) -> Rows:
    rows = []
    for section, students in rosters.items():
        totals_rows = ["Total Points"] * {1: 2, -3: 0, 2**40: 3}.get(section, 1)
        for row in rng.sheet(section, students, totals_rows):
            is_totals = row["student_name"] == "Total Points"
            typical_values = (
                ["4", "4.0", "5", "10"]
                if is_totals
                else ["1", "2", "3", "3.5", "04", "5"]
            )
            rows.append(
                row
                | {
                    c: rng.mostly(typical_values, _EDGE_CASE_CELLS)
                    for c in SCORE_COLUMNS_BY_TABLE["homework_sheets"]
                }
            )
    return rows


def _generate_exceptions(
    rng: _RandomDataGenerator, rosters: dict[int, list[str]]
) -> Rows:
    kinds = ["incomplete_homework", "one_correction", "other", None]
    return [
        {"section_id": section, "student_name": name, "list_kind": kind}
        for section, students in rosters.items()
        for name, kind in product([*students, None, "Not Enrolled"], kinds)
        if rng.random() < 0.25
    ]


def _generate_edits(rng: _RandomDataGenerator, rosters: dict[int, list[str]]) -> Rows:
    headers = [
        column_to_header(column)
        for column in ("c1d1", "c2d3", "c10d2", "testrev2", "ch_9")
    ]
    edge_case_labels = [
        None,
        "",
        "c1d1",
        "C01D1",
        "C11D1",
        "C1D1\n",
        "Ch.9",
        "TestRev4",
        "C1234567890D1",
    ]
    rows = []
    for edit_id in range(500):
        section = rng.by_size(SECTION_SIZES)
        tab = rng.mostly(
            [*TABS[:9], *TABS[:2], *["Classwork", "Homework"] * 3], ["Lost Tab"]
        )
        labels = headers if tab in ("Classwork", "Homework") else ["score"]
        edge_case_names = [None, "Total", "Total Points", "Late Joiner"]
        edited_at = datetime(2025, 1, 30) + timedelta(minutes=15 * rng.randrange(300))
        rows.append(
            {
                "edit_id": edit_id,
                "section_id": section,
                "tab": tab,
                "column_label": rng.mostly(labels, edge_case_labels),
                "student_name": rng.mostly(rosters[section][:3], edge_case_names),
                "new_value": rng.mostly(_SCORES[5:], _EDGE_CASE_SCORES),
                "is_removal": rng.random() < 0.15,
                "editor_id": rng.choice([1, 1, 2, 3, None]),
                "edited_at": edited_at,
                "received_at": edited_at
                + timedelta(minutes=rng.choice([0, 60, 61, 3000])),
            }
        )
    return rows


def _generate_points(rng: _RandomDataGenerator) -> Rows:
    rows, ids = [], count()
    for market, size in MARKET_SIZES.items():
        for participant in range(size):
            side = "demand" if participant % 2 == 0 or market == 11 else "supply"
            segment = rng.choice(["household", "business", "entrant", "unknown", None])
            income = rng.mostly([20.0, 30.0, 45.0], [None, 0.0])
            prices = (
                rng.sample(range(1, 14), 6)
                if market in (2**40, 3)
                else [1, 2, 4, 6, 6, 12]
            )
            elasticity = rng.choice(
                [-1, -1, 0, -2] if side == "demand" else [1, 1, 0, 2]
            )
            for price in prices:
                quantity = (
                    round(rng.mostly([3], [1, 30]) * (price / 4) ** elasticity * 4) / 4
                )
                rows.append(
                    {
                        "point_id": next(ids),
                        "market_id": market,
                        "participant_id": participant,
                        "segment": segment,
                        "side": rng.mostly([side], [None, "Demand", "bid"], 0.03),
                        "income": income,
                        "price": (
                            rng.mostly([price], [None, 0, -2], 0.03) if market else None
                        ),
                        "quantity": rng.mostly([quantity], [None, 0, 0, 0, -1]),
                        "submitted_at": datetime(2024, 12, 1)
                        + timedelta(rng.randrange(70) / 2),
                    }
                )
    return rows


def _generate_curves(rng: _RandomDataGenerator) -> Rows:
    rows = []
    for curve_id in range(260):
        side = rng.choice(["demand", "supply"])
        steepness = rng.mostly([0.5, 1.0, 2.0, 4.0], [0.0, 0.0, -1.0], 0.3)
        rows.append(
            {
                "curve_id": curve_id,
                "market_id": rng.mostly(list(range(50)), [2**40], 0.34),
                "segment": rng.choice(["domestic", "domestic", "foreign", None]),
                "side": rng.mostly([side], [None, "supply "], 0.05),
                "curve_form": rng.mostly(
                    ["direct", "direct", "inverse"], [None, "log"], 0.05
                ),
                "intercept": rng.mostly([-6.0, 0.0, 3.0, 8.0, 20.0], [None], 0.03),
                "slope": rng.mostly(
                    [-steepness if side == "demand" else steepness], [None], 0.03
                ),
            }
        )
    return rows


def _get_period_start(period_no: int) -> datetime:
    year, month = divmod(period_no - 1, 12)
    return datetime(2022 + year, month + 1, 1)


def _generate_reports(rng: _RandomDataGenerator) -> Rows:
    ids = count()
    return [
        {
            "report_id": next(ids),
            "market_id": market,
            "period_no": period,
            "price": rng.mostly(
                [2.0, 2.5, 3.0, 4.0, 5.5, 7.0], [None, 0.0, -1.0], 0.03
            ),
            "quantity": rng.mostly(
                [10.0, 12.0, 15.0, 20.0, 31.0], [None, 0.0, 0.0, -1.0]
            ),
            "reported_at": _get_period_start(period)
            + timedelta(rng.choice([5, 20, 45, 50, 70])),
        }
        for market, period in product(MARKET_SIZES, range(-1, 36))
        for _ in range(rng.mostly([1, 1, 2], [0], 0.05) * (7 if market == 2**40 else 1))
    ]


def _generate_shocks(rng: _RandomDataGenerator) -> Rows:
    rows = []
    for shock_id in range(500):
        driver = rng.choice(DRIVERS)
        occurred_at = _get_period_start(rng.randrange(0, 30)) + timedelta(
            rng.choice([0, 5, 20, 27.99])
        )
        rows.append(
            {
                "shock_id": shock_id,
                "market_id": rng.by_size(MARKET_SIZES),
                "driver": rng.mostly([driver], [None, "Taste", "weather"]),
                "direction": rng.mostly([1, -1], [None, 0, 2]),
                "occurred_at": rng.mostly([occurred_at], [None], 0.05),
                "received_at": occurred_at + timedelta(rng.randrange(40)),
                "headline": rng.mostly(
                    [f"News of {driver}"], [None, "", " \t", "NEWS"]
                ),
            }
        )
    return rows


def _generate_market_links(rng: _RandomDataGenerator) -> Rows:
    markets = [*MARKET_SIZES, *range(90, 96)]
    return [
        {
            "market_id": rng.choice(markets),
            "related_market_id": rng.mostly(markets, [2**40, 2**40, 2**40, None], 0.4),
            "link_kind": rng.mostly(
                ["substitute", "complement", "input"], [None, "unsure"]
            ),
        }
        for _ in range(45)
    ]


def _generate_price_changes(rng: _RandomDataGenerator) -> Rows:
    prices = [0.5, 1.0, 2.0, 3.0, 4.0, 5.5, 6.0, 12.0, 40.0]
    return [
        {
            "change_id": change_id,
            "market_id": rng.by_size(MARKET_SIZES | {99: 3}),
            "period_no": rng.mostly(list(range(36)), [None]),
            "old_price": rng.mostly(prices, [None, 0.0]),
            "new_price": rng.mostly(prices, [None, 0.0]),
            "short_run_elasticity": rng.choice([0.2, -0.3, None]),
            "long_run_elasticity": rng.choice([0.7, -1.5, None]),
            "reported_change": rng.choice([-0.4, 0.4, 0.0, 0.05, None]),
        }
        for change_id in range(120)
    ]
