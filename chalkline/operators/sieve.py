"""Bloom filter pre-filtering to reduce the shuffle when only a few rows can match a join.

The filter is stored as a table, and each key sets three bits of one 64-bit word. The number of
words is fixed, so the table can be broadcast regardless of data size. The false positive rate is
about 5% at ten million keys and rises with more keys, but there are never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns, alias_exprs

_BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and the rest.

    Rows with equal keys go to the same output, and key comparison is null-safe. Each output rescans
    ``df`` and ``lookup_df``, so both should be cheap to read.
    """
    dtypes = dict(df.dtypes)
    # Cast the keys to matching types: unlike join equality, the hash depends on the data type.
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({name} AS {dtypes[name]})' for name in key)})"
    )
    bloom_exprs = alias_exprs(
        _word=f"pmod(shiftright({key_hash}, 18), {_BLOOM_FILTER_WORDS})",
        _bits=" | ".join(
            f"shiftleft(1L, INT(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        ),
    )
    bloom_filter = (
        lookup_df.selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(*agg_columns(_set="bit_or(_bits)"))
    )
    probed = df.selectExpr("*", *bloom_exprs).join(
        bloom_filter.hint("broadcast"), "_word", "left"
    )
    might_contain = "(coalesce(_set, 0L) & _bits) = _bits"
    temp_columns = ("_word", "_bits", "_set")
    return probed.where(might_contain).drop(*temp_columns), probed.where(
        f"NOT ({might_contain})"
    ).drop(*temp_columns)
