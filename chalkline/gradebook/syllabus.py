"""Syllabus configuration and column metadata for the coursework sheets.

Term 1 runs in cycles of class days, with a few test reviews outside any cycle; term 2 runs in
chapters. Tables name these columns ``c3d2``, ``testrev1`` and ``ch_5``; the teachers' source sheets
use the headers ``C3D2``, ``TestRev1`` and ``Ch. 5``.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from importlib.resources import files
from itertools import chain

from chalkline.functions.sql import first_matching_label, literal
from chalkline.sources.tables import SHEET_ROW_SCHEMA, SchemaError

# Regex patterns for the three header formats in a coursework sheet.
DAY_HEADER = "C([0-9]{1,9})D([0-9]{1,9})"
REVIEW_HEADER = "TestRev[123]"
CHAPTER_HEADER = "Ch[.] ([0-9]{1,9})"

REVIEW_CYCLE = 0

# Sentinel values that teachers enter for unsubmitted homework, by term.
MISSING_TOKENS = {1: "NA", 2: "0"}


class SyllabusError(ValueError):
    """Raised when a syllabus configuration is invalid."""


@dataclass(frozen=True)
class SheetItem:
    """Metadata for one score column in the classwork or homework sheet."""

    sheet_kind: str
    column: str
    term: int
    quarter_no: int
    cycle_no: int | None = None
    day_no: int | None = None
    chapter_no: int | None = None

    @property
    def header(self) -> str:
        """The column's header in the source sheet."""
        return column_to_header(self.column)


def column_to_header(column: str) -> str:
    """Convert a table column name to its source sheet header."""
    return column.upper().replace("TESTREV", "TestRev").replace("CH_", "Ch. ")


def column_of(header: str) -> str:
    """Convert a source sheet header to its table column name."""
    return header.replace("Ch. ", "ch_").lower()


@dataclass(frozen=True)
class Syllabus:
    """The course calendar, maximum points, droppable classwork and quiz correction rules.

    Only the listed ``chapters`` are graded; other chapter columns are excluded from both terms.
    ``forgivable_days`` holds (cycle, day) pairs. A correction recovers one point for every
    ``lost_points_per_point_back`` points lost. A student may submit up to ``usual_corrections``, or
    ``reduced_corrections`` if listed for the reduced limit.
    """

    name: str = "standard"
    q2_first_cycle: int = 6
    chapters: tuple[int, ...] = (5, 6, 7, 8, 9, 10, 11)
    q4_first_chapter: int = 9
    classwork_points: float = 4.0
    chapter_points: float = 4.0
    forgivable_cycles: tuple[int, ...] = (1,)
    forgivable_days: tuple[tuple[int, int], ...] = ((2, 5),)
    lost_points_per_point_back: float = 3.0
    usual_corrections: int = 2
    reduced_corrections: int = 1

    def __post_init__(self) -> None:
        int_values = [
            self.q2_first_cycle,
            *self.forgivable_cycles,
            *chain(*self.forgivable_days),
        ]
        int_values += [self.q4_first_chapter, *self.chapters]
        int_values += [self.usual_corrections, self.reduced_corrections]
        if not all(type(value) is int and value >= 0 for value in int_values):
            raise SyllabusError(
                "cycles, days, chapters and corrections must be whole numbers"
            )
        if len(set(self.chapters)) < len(self.chapters):
            raise SyllabusError("a chapter is listed twice")
        if any(len(day) != 2 for day in self.forgivable_days):
            raise SyllabusError("a forgivable day is a cycle and a day")
        points = [
            self.classwork_points,
            self.chapter_points,
            self.lost_points_per_point_back,
        ]
        if not all(
            isinstance(value, int | float) and 0 < value < math.inf for value in points
        ):
            raise SyllabusError("points must be positive numbers")

    @classmethod
    def from_json(cls, text: str) -> Syllabus:
        """Parse a syllabus from a JSON string, using defaults for omitted fields."""
        try:
            settings = dict(json.loads(text))
            for name in settings.keys() & {"chapters", "forgivable_cycles"}:
                settings[name] = tuple(settings[name])
            days = tuple(
                map(tuple, settings.pop("forgivable_days", cls.forgivable_days))
            )
            return cls(forgivable_days=days, **settings)
        except (TypeError, ValueError) as error:
            raise SyllabusError(str(error)) from error

    def items(self, sheet_kind: str, columns: Iterable[str]) -> list[SheetItem]:
        """Parse score column names into sheet items. Raises ``SchemaError`` if one is unrecognized."""
        return [
            self._item(sheet_kind, column)
            for column in columns
            if column not in SHEET_ROW_SCHEMA
        ]

    def grades(self, item: SheetItem) -> bool:
        """Return whether a column is graded: all days and reviews are, but only listed chapters."""
        return item.chapter_no is None or item.chapter_no in self.chapters

    def forgives_classwork(self, item: SheetItem) -> bool:
        """Return whether a low score on this class day may be dropped."""
        in_forgivable_cycle = item.cycle_no in self.forgivable_cycles
        return (
            in_forgivable_cycle or (item.cycle_no, item.day_no) in self.forgivable_days
        )

    def label_fields(self, label_col: str) -> dict[str, str]:
        """Build SQL expressions that parse a column of header labels into kind, numbers and quarter."""
        is_review = _matches(label_col, REVIEW_HEADER)
        cycle = (
            f"IF({is_review}, {REVIEW_CYCLE}, {_extract_int(label_col, DAY_HEADER, 1)})"
        )
        chapter = _extract_int(label_col, CHAPTER_HEADER, 1)
        kind_conditions = {
            "day": _matches(label_col, DAY_HEADER),
            "review": is_review,
            "chapter": _matches(label_col, CHAPTER_HEADER),
        }
        return {
            "label_kind": first_matching_label(kind_conditions, otherwise="invalid"),
            "cycle_no": cycle,
            "day_no": f"IF({is_review}, 0, {_extract_int(label_col, DAY_HEADER, 2)})",
            "chapter_no": chapter,
            "quarter_no": self.quarter_of(cycle, chapter),
        }

    def quarter_of(self, cycle: str, chapter: str) -> str:
        """Build a SQL expression for the quarter of a cycle or chapter number, whichever is not null."""
        return first_matching_label(
            {
                1: f"{cycle} < {self.q2_first_cycle}",
                2: f"{cycle} >= {self.q2_first_cycle}",
                3: f"{chapter} < {self.q4_first_chapter}",
                4: f"{chapter} >= {self.q4_first_chapter}",
            }
        )

    def _item(self, sheet_kind: str, column: str) -> SheetItem:
        header = column_to_header(column)
        if day_match := re.fullmatch(DAY_HEADER, header):
            quarter = 1 if int(day_match[1]) < self.q2_first_cycle else 2
            return SheetItem(
                sheet_kind, column, 1, quarter, int(day_match[1]), int(day_match[2])
            )
        if sheet_kind == "classwork":
            raise SchemaError(f"classwork column {column!r} is no class day")
        if re.fullmatch(REVIEW_HEADER, header):
            return SheetItem(sheet_kind, column, 1, 1, REVIEW_CYCLE, 0)
        if chapter_match := re.fullmatch(CHAPTER_HEADER, header):
            quarter = 3 if int(chapter_match[1]) < self.q4_first_chapter else 4
            return SheetItem(
                sheet_kind, column, 2, quarter, chapter_no=int(chapter_match[1])
            )
        raise SchemaError(f"homework column {column!r} is no day, review or chapter")


STANDARD_SYLLABUS = Syllabus()


def load_bundled_syllabi(*names: str) -> list[Syllabus]:
    """Load the named syllabi bundled with Chalkline, or all of them if no names are given."""
    folder = files(__package__) / "syllabi"
    paths = [folder / f"{name}.json" for name in names] or folder.iterdir()
    return [Syllabus.from_json(path.read_text("utf-8")) for path in paths]


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A{pattern}\z")


def _matches(label_col: str, pattern: str) -> str:
    return f"({label_col} RLIKE {_anchor_pattern(pattern)})"


def _extract_int(label_col: str, pattern: str, group: int) -> str:
    return f"CAST(nullif(regexp_extract({label_col}, {_anchor_pattern(pattern)}, {group}), '') AS INT)"
