"""Per-key map state for streaming results that depend on all rows for a key."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from chalkline.functions.sql import agg_columns

# A group's active salts are tracked in a single 64-bit mask.
_NUM_SALTS = 64

# Pickle this module by value with the task closure, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def updated_groups(
    updates: DataFrame, group: Sequence[str], item: Sequence[str], mode: str = "update"
) -> DataFrame:
    """Emit all current rows of every group that has a new or updated row in the micro-batch.

    The ``item`` columns identify a row within its group, and the last write wins. Each row is one
    map entry in Spark's state store, and tasks iterate over rows one at a time, so a group need not
    fit in memory and unchanged groups are not processed. Downstream logic can then be ordinary
    batch code. ``mode`` is the stream's output mode.
    """
    processor = _GroupStateProcessor(updates.schema, list(item))
    return updates.groupBy(*group).transformWithState(
        processor, updates.schema, mode, "none"
    )


def updated_group_totals(
    df: DataFrame,
    group: Sequence[str],
    item: Sequence[str],
    *,
    spread_by: str,
    **totals: str,
) -> DataFrame:
    """Emit running ``totals`` for every ``item`` of each group with new rows in the micro-batch.

    Groups may be arbitrarily skewed, so items are salted by the hash of ``spread_by``, an expression
    over the item columns. Each salt (``part_no``) has its own state key, spreading the group across
    tasks. An extra group-level total is sent to every active salt so those without new rows emit too.
    """
    key = [*group, *item]
    salt_expr = f"INT(pmod(xxhash64({spread_by}), {_NUM_SALTS}))"
    active_salts_expr = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), part -> bit_get(_parts, part) = 1)"
    )
    salted_df = (
        df.selectExpr("*", f"1L << {salt_expr} AS _parts")
        .groupingSets([key, list(group)], *key)
        .agg(
            *agg_columns(
                **totals, _parts="bit_or(_parts)", _is_whole="grouping_id() > 0"
            )
        )
        .selectExpr("* EXCEPT (_parts)", f"explode({active_salts_expr}) AS part_no")
    )
    updated_df = updated_groups(salted_df, [*group, "part_no"], ["_is_whole", *item])
    return updated_df.where("NOT _is_whole").drop("_is_whole")


class _GroupStateProcessor(StatefulProcessor):
    def __init__(self, schema: StructType, item: list[str]) -> None:
        self._schema, self._item = schema, item

    def init(self, handle: StatefulProcessorHandle) -> None:
        item_schema = StructType([self._schema[name] for name in self._item])
        self._rows = handle.getMapState("rows", item_schema, self._schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        for row in rows:
            self._rows.updateValue(tuple(row[name] for name in self._item), tuple(row))
        make_row = Row(*self._schema.names)
        for values in self._rows.values():
            yield make_row(*values)
