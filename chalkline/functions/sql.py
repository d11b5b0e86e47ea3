"""Helpers for safely building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal; floats map to doubles, lists and tuples to arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value).lower()
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's ${...} variable substitution.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, list | tuple):
        return array(map(literal, value))
    raise TypeError(f"cannot write {type(value).__name__} as a SQL literal")


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def is_in(value: str, choices: Iterable[Any]) -> str:
    """Check whether ``value`` is in the literal ``choices``.

    The result is null for a null value, unless ``choices`` is empty, which is always false.
    """
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def recode(value: str, mapping: Mapping[Any, Any], otherwise: str = "NULL") -> str:
    """Build a CASE expression that looks up ``value`` in a small constant ``mapping``."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END" if cases else otherwise


def first_matching_label(rules: Mapping[Any, str], otherwise: Any = None) -> str:
    """Return the first label in ``rules`` (label to condition) whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def matching_labels(rules: Mapping[str, str]) -> str:
    """Build an array with one element per rule: its label if the condition is true, else null."""
    return array(
        f"IF({condition}, {literal(label)}, NULL)" for label, condition in rules.items()
    )


def alias_exprs(**exprs: str) -> list[str]:
    """Alias each expression to its keyword name for ``DataFrame.selectExpr``."""
    return [f"{sql} AS {quoted(name)}" for name, sql in exprs.items()]


def agg_columns(**exprs: str) -> list[Column]:
    """Convert named expressions to aliased ``Column`` objects for ``agg``."""
    return [expr(sql) for sql in alias_exprs(**exprs)]
