"""An exact string similarity join for small edit distances that avoids comparing all pairs.

Each string generates signatures such that two strings within the threshold always share one. An
equi-join on the signatures yields candidate pairs, and the edit distance is computed only for those.
There are two kinds of signature:

* Segments (Li et al., "Pass-Join", 2011). If a string is split into ``k + 1`` segments, ``k`` edits
  leave one intact. These are few, but in a large group too many strings share a segment such as a
  first name.
* Deletion variants (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Strings
  within ``k`` edits become equal once at most ``k`` characters are deleted from each. These are
  numerous, but only similar strings share one, regardless of group size.

Large groups use deletion variants, except for long strings, which would generate too many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.operators.joins import join_salted
from chalkline.session import shuffle_partitions
from chalkline.sources.workspace import materialize

LARGE_GROUP_THRESHOLD = 500
LONG_TEXT_THRESHOLD = 48


def find_fuzzy_matches(
    texts: DataFrame,
    group_keys: Sequence[str],
    max_distance: int,
    size_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Match each probe to every target in its group within ``max_distance`` edits.

    ``texts`` must be unique on the ``group_keys`` columns, ``text`` and ``is_target``. Rows that
    are not targets are probes. The result has the group keys, ``probe``, ``target`` and their
    Levenshtein ``distance`` in code points.
    """
    groups = texts.groupBy(*group_keys).agg(
        *agg_columns(is_large=f"count(*) > {size_threshold}")
    )
    flagged = join_salted(
        texts, groups.where("is_large"), group_keys, spread_by="text", how="left"
    )
    flagged = flagged.selectExpr(
        *group_keys, "text", "is_target", "is_large IS TRUE AS is_large"
    )
    flagged = materialize(
        flagged.repartition(shuffle_partitions(texts.sparkSession), *group_keys, "text")
    )
    targets = flagged.where("is_target")
    probes = flagged.where("NOT is_target")

    def select_signatures(df: DataFrame, text_alias: str) -> DataFrame:
        return df.selectExpr(*group_keys, f"text AS {text_alias}", "signature")

    def generate_deletions(df: DataFrame, max_length: int) -> DataFrame:
        return _deletion_variants(
            df.where(f"is_large AND length(text) <= {max_length}"), max_distance
        )

    target_signatures = select_signatures(
        _target_segments(targets, max_distance), "target"
    ).unionByName(
        select_signatures(generate_deletions(targets, LONG_TEXT_THRESHOLD), "target")
    )
    probe_signatures = select_signatures(
        _probe_segments(probes, max_distance), "probe"
    ).unionByName(
        select_signatures(
            generate_deletions(probes, LONG_TEXT_THRESHOLD + max_distance), "probe"
        )
    )
    # Force a sort-merge join: Spark cannot estimate the exploded row count, so it must not broadcast.
    # The signature is the first join key because sorting is fast only with a selective first column.
    return (
        probe_signatures.hint("merge")
        .join(target_signatures, ["signature", *group_keys])
        .selectExpr(*group_keys, "probe", "target")
        .distinct()
        .selectExpr("*", f"levenshtein(probe, target, {max_distance}) AS distance")
        .where("distance >= 0")
    )


def _deletion_variants(texts: DataFrame, max_distance: int) -> DataFrame:
    """Generate a signature for each variant with up to ``max_distance`` characters deleted.

    Deletions are applied at ascending positions; the position past the end means no deletion.
    """
    variants = texts.selectExpr("*", "text AS variant", "0 AS deleted_at")
    for _ in range(max_distance):
        variants = variants.selectExpr(
            "* EXCEPT (deleted_at)",
            "explode(sequence(deleted_at, length(variant))) AS deleted_at",
        ).selectExpr(
            "* EXCEPT (variant)", "overlay(variant, '', deleted_at + 1, 1) AS variant"
        )
    return variants.selectExpr("*", "xxhash64(variant) AS signature")


def _target_segments(targets: DataFrame, max_distance: int) -> DataFrame:
    explode_expr = f"explode(sequence(0, {max_distance})) AS piece"
    segments = targets.selectExpr(
        "*", "length(text) AS target_length", explode_expr, "0 AS shift"
    )
    return _hash_segments(segments, max_distance)


def _probe_segments(probes: DataFrame, max_distance: int) -> DataFrame:
    """Generate a signature for each probe substring that could match a target segment.

    The shifts are bounded because some intact segment has no more edits than segments on each side.
    """
    lengths = f"sequence(greatest(length(text) - {max_distance}, 0), length(text) + {max_distance})"
    segments = (
        probes.selectExpr("*", f"explode({lengths}) AS target_length")
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS piece")
        .selectExpr("*", "explode(sequence(-piece, piece)) AS shift")
        .where(f"abs(length(text) - target_length - shift) <= {max_distance} - piece")
    )
    return _hash_segments(segments, max_distance)


def _hash_segments(segments: DataFrame, max_distance: int) -> DataFrame:
    start = f"(piece * target_length DIV {max_distance + 1})"
    end = f"((piece + 1) * target_length DIV {max_distance + 1})"
    segment_text = f"substr(text, {start} + shift + 1, {end} - {start})"
    return segments.where(
        f"NOT is_large OR target_length > {LONG_TEXT_THRESHOLD}"
    ).selectExpr(
        "*", *alias_exprs(signature=f"xxhash64(target_length, piece, {segment_text})")
    )
