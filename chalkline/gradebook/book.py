"""Access to gradebook inputs: all sections' sheets, the assessment catalog and the syllabus."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import literal, is_in
from chalkline.gradebook.catalog import Catalog
from chalkline.gradebook.syllabus import SheetItem, Syllabus
from chalkline.session import run_concurrently
from chalkline.sources.tables import DataFolder, SchemaError

STUDENT_KEY = ("section_id", "student_name")
SCORE_KEY = ("section_id", "tab", "student_name")

# Values of student_name that identify metadata rows rather than students.
ASSESSMENT_LABELS = ("Total", "Weight", "Multiplier")
TOTALS_LABEL = "Total Points"

# Both student predicates evaluate to null for a null name, so filters drop those rows too.
IS_ASSESSED_STUDENT = f"NOT {is_in('student_name', ASSESSMENT_LABELS)}"
IS_SHEET_STUDENT = f"student_name != {literal(TOTALS_LABEL)}"
IS_TOTALS_ROW = f"student_name = {literal(TOTALS_LABEL)}"


class Gradebook:
    """Input tables for grading, each loaded lazily on first access."""

    def __init__(
        self, loader: Callable[[str], DataFrame], syllabus: Syllabus | None = None
    ) -> None:
        self._load = cached_loader = cache(loader)
        self._count = cache(lambda name: cached_loader(name).count())
        self.syllabus = syllabus or Syllabus()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        syllabus: Syllabus | None = None,
        *,
        checked: bool = False,
        ahead: Sequence[str] = (),
    ) -> Gradebook:
        """Read a gradebook from a data folder, validating table schemas if ``checked`` is set.

        All tables come from the same import snapshot, even if another import finishes meanwhile.
        Opening a table blocks on file listing and footer reads, so the tables in ``ahead`` are
        eagerly opened and counted, concurrently with loading the catalog.
        """
        book = cls(partial(DataFolder(spark, folder).read, checked=checked), syllabus)
        if ahead:
            count_tasks = [partial(book.n_rows, name) for name in ahead]
            run_concurrently(spark, lambda: book.catalog, *count_tasks)
        return book

    @classmethod
    def of(cls, syllabus: Syllabus | None = None, **tables: DataFrame) -> Gradebook:
        """Create a gradebook from DataFrames keyed by table name."""
        return cls(tables.__getitem__, syllabus)

    def narrowed(self, keep: Callable[[DataFrame], DataFrame]) -> Gradebook:
        """Return a copy with the ``keep`` filter applied to every table of section data."""
        return self._derived(lambda name: keep(self._load(name)))

    def replacing(self, **tables: DataFrame) -> Gradebook:
        """Return a copy with the given tables of section data replaced."""
        derived = self.amended(**tables)
        overrides = Gradebook.of(**tables)
        derived._count = lambda name: (overrides if name in tables else self).n_rows(
            name
        )
        return derived

    def amended(self, **tables: DataFrame) -> Gradebook:
        """Return a copy with edited tables. Unlike ``replacing``, reuse the original row counts."""
        return self._derived(
            lambda name: tables[name] if name in tables else self._load(name)
        )

    def under(self, syllabus: Syllabus) -> Gradebook:
        """Return a copy with the same sheets and a different syllabus."""
        derived = self._derived(self._load)
        derived.syllabus = syllabus
        return derived

    @cached_property
    def catalog(self) -> Catalog:
        """The course's assessment catalog."""
        return Catalog.from_table(self._load("assessment_catalog"))

    @property
    def assessment_rows(self) -> DataFrame:
        """All rows from all assessment tabs."""
        return self._load("assessment_rows")

    @property
    def exceptions(self) -> DataFrame:
        """The exception lists of students subject to special grading rules."""
        return self._load("student_exceptions")

    def sheet(self, sheet_kind: str) -> DataFrame:
        """Return the wide-format ``classwork`` or ``homework`` table."""
        return self._load(f"{sheet_kind}_sheets")

    def n_rows(self, table_name: str) -> int:
        """Return a table's row count before any filters or edits, for sizing partitions."""
        return self._count(table_name)

    def columns(self, sheet_kind: str) -> list[SheetItem]:
        """Return all of a sheet's item columns, graded or not."""
        return self.syllabus.items(sheet_kind, self.sheet(sheet_kind).columns)

    def items(self, sheet_kind: str, term: int | None = None) -> list[SheetItem]:
        """Return a sheet's graded columns, optionally filtered by term."""
        graded_items = filter(self.syllabus.grades, self.columns(sheet_kind))
        return [item for item in graded_items if term in (None, item.term)]

    def chapters(self) -> list[SheetItem]:
        """Return the syllabus's chapter columns, raising ``SchemaError`` if any is missing."""
        items = self.items("homework", term=2)
        if missing := sorted(
            set(self.syllabus.chapters) - {item.chapter_no for item in items}
        ):
            raise SchemaError(f"the homework sheets lack the listed chapters {missing}")
        return items

    def with_listing(
        self, students_df: DataFrame, list_kind: str, flag_col: str
    ) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for students on the given exception list."""
        exceptions_df = (
            self.exceptions.where(f"list_kind = {literal(list_kind)}")
            .selectExpr(*STUDENT_KEY)
            .distinct()
            .selectExpr("*", "true AS _listed")
        )
        joined_df = students_df.join(exceptions_df, list(STUDENT_KEY), "left")
        return joined_df.selectExpr(
            "* EXCEPT (_listed)", f"_listed IS NOT NULL AS {flag_col}"
        )

    def _derived(self, loader: Callable[[str], DataFrame]) -> Gradebook:
        derived = Gradebook(loader, self.syllabus)
        derived.catalog, derived._count = self.catalog, self._count
        return derived
