"""Assessment catalog for the course.

The catalog is configuration shared by all sections. It is collected once, subject to a size limit,
and compiled into SQL expressions, so catalog lookups need no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chalkline.functions.sql import literal, alias_exprs, recode
from chalkline.sources.tables import SCHEMAS

MAX_ASSESSMENTS = 200


@dataclass(frozen=True)
class Assessment:
    """One tab of the assessment workbook. ``slot`` is its zero-based index in the catalog."""

    slot: int
    tab: str
    term: int
    category: str
    item_ord: int
    quarter_no: int | None
    weight: float

    @property
    def score(self) -> str:
        """Name of the mark-book column holding the student's uncapped score on this tab."""
        return f"score_{self.slot}"

    @property
    def row_no(self) -> str:
        """Name of the mark-book column holding the student's first row number (null if absent)."""
        return f"row_no_{self.slot}"

    @property
    def listed(self) -> str:
        """SQL predicate on the mark book that is true if the student has a row on this tab."""
        return f"({self.row_no} IS NOT NULL)"

    def constant(self, field: str) -> str:
        """Return a catalog field as a typed SQL literal."""
        return f"CAST({literal(getattr(self, field))} AS {_field_type(field)})"


@dataclass(frozen=True)
class Catalog:
    """Assessments sorted by term, category and ``item_ord``."""

    assessments: tuple[Assessment, ...]

    @classmethod
    def from_table(cls, catalog_df: DataFrame) -> Catalog:
        """Load the catalog, enforcing a size limit because each assessment needs its own column."""
        rows = catalog_df.limit(MAX_ASSESSMENTS + 1).collect()
        if not 0 < len(rows) <= MAX_ASSESSMENTS:
            raise ValueError(
                f"the catalog must list 1 to {MAX_ASSESSMENTS} assessments"
            )
        rows.sort(key=lambda row: (row.term, row.category, row.item_ord, row.tab))
        return cls(
            tuple(Assessment(slot, **row.asDict()) for slot, row in enumerate(rows))
        )

    def __iter__(self) -> Iterator[Assessment]:
        return iter(self.assessments)

    def of(self, term: int, category: str | None = None) -> list[Assessment]:
        """Return a term's assessments, optionally filtered by category."""
        return [
            item
            for item in self
            if item.term == term and category in (None, item.category)
        ]

    def first(self, term: int, category: str) -> Assessment:
        """Return the term's first assessment in a category, which defines the category's roster."""
        items = self.of(term, category)
        if not items:
            raise ValueError(f"the catalog has no {category} in term {term}")
        return items[0]

    def roster_tab(self, item: Assessment) -> Assessment:
        """Return the tab that defines the roster for ``item``. Exams use the term's first quiz."""
        return self.first(
            item.term, "quiz" if item.category == "exam" else item.category
        )


def tab_fields(items: Sequence[Assessment], *fields: str) -> list[str]:
    """Build aliased expressions that look up catalog ``fields`` by the ``tab`` column."""

    def lookup_expr(field: str) -> str:
        values_by_tab = {item.tab: getattr(item, field) for item in items}
        return f"CAST({recode('tab', values_by_tab)} AS {_field_type(field)})"

    return alias_exprs(**{field: lookup_expr(field) for field in fields})


def _field_type(field: str) -> str:
    return "int" if field == "slot" else SCHEMAS["assessment_catalog"][field]
