"""Naive Bayes classification of news headlines by market driver, trained on analysts' labels.

The vocabulary grows with the data, so the model is a table with a row per word rather than a matrix
held by one process. Word counts are pre-aggregated before the shuffle, and frequent words are salted
when headlines are joined to the model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, is_in
from chalkline.functions.text import lower_case
from chalkline.markets.shocks import DRIVERS
from chalkline.models.evaluation import is_held_out, write_holdout_metrics
from chalkline.operators.joins import join_hot_salted
from chalkline.sources.store import StoredTable
from chalkline.sources.workspace import materialize

# Sentinel token added once per headline. It cannot collide with a word; its row holds the priors.
_PRIOR_TOKEN = " "

# Log-likelihoods are summed as integer multiples of this unit, so summation order cannot affect ties.
_UNIT = 1e-9


def model_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the model table: one row per ``word``, with its ``counts`` for each of ``DRIVERS``."""
    return StoredTable(spark, f"{output_dir}/headline_model", ["word"])


def label_headlines(
    shocks: DataFrame, output_dir: str, model_from: str | None = None
) -> DataFrame:
    """Train on the labelled events that are not held out, and predict a driver for every headline.

    If ``model_from`` is the output directory of an earlier run, its model is reused without retraining.
    """
    events = (
        shocks.where("headline IS NOT NULL")
        .selectExpr(
            "shock_id",
            "headline",
            f"IF({is_in('driver', DRIVERS)}, driver, NULL) driver",
        )
        .distinct()
        .selectExpr(
            "shock_id",
            *alias_exprs(is_held_out=is_held_out("shock_id"), known_driver="driver"),
            *alias_exprs(text=lower_case("headline")),
        )
    )
    events = materialize(events)
    model = model_table(shocks.sparkSession, model_from or output_dir)
    if not model_from:
        model.replace(
            word_counts(events.where("known_driver IS NOT NULL AND NOT is_held_out"))
        )

    predictions = materialize(predict(events, model.read()))
    write_holdout_metrics(
        predictions.where("known_driver IS NOT NULL AND is_held_out"),
        output_dir,
        "headline",
        n_rows="count(*)",
        accuracy="avg(double(predicted_driver = known_driver))",
    )
    return predictions


def word_counts(examples: DataFrame) -> DataFrame:
    """Build the model by counting the words of the lower-case ``text`` per ``known_driver``."""
    counts = array(f"count_if(known_driver = {literal(driver)})" for driver in DRIVERS)
    return _explode_words(examples).groupBy("word").agg(*agg_columns(counts=counts))


def predict(events: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the lower-case ``text`` of distinct events with a ``predicted_driver``.

    Uses Laplace (add-one) smoothing and ignores out-of-vocabulary words.
    """
    event_cols = [column for column in events.columns if column != "text"]
    class_indices = range(len(DRIVERS))
    is_word = f"word != {literal(_PRIOR_TOKEN)}"
    vocab_size, words_by_driver, headlines_by_driver = model.selectExpr(
        f"count_if({is_word})",
        array(f"sum(IF({is_word}, counts[{idx}], 0))" for idx in class_indices),
        f"max(counts) FILTER (WHERE NOT {is_word})",
    ).first()
    if headlines_by_driver is None:
        return events.selectExpr(
            *event_cols, "CAST(NULL AS STRING) AS predicted_driver"
        )

    def log_weight_expr(idx: int) -> str:
        normaliser = literal(math.log(max(1, words_by_driver[idx] + vocab_size)))
        log_weight = (
            f"IF({is_word}, ln(counts[{idx}] + 1) - {normaliser}, ln(counts[{idx}]))"
        )
        return f"CAST({log_weight} / {_UNIT} AS BIGINT)"

    weight_exprs = {
        DRIVERS[idx]: log_weight_expr(idx)
        for idx in class_indices
        if headlines_by_driver[idx]
    }
    weights = model.selectExpr("word", *alias_exprs(**weight_exprs))
    class_scores = array(f"sum({driver})" for driver in weight_exprs)
    prediction = (
        f"{literal(list(weight_exprs))}[array_position(totals, array_max(totals)) - 1]"
    )
    return (
        join_hot_salted(
            _explode_words(events), weights, ["word"], spread_by=", ".join(event_cols)
        )
        .groupBy(*event_cols)
        .agg(*agg_columns(totals=class_scores))
        .selectExpr(*event_cols, *alias_exprs(predicted_driver=prediction))
    )


def _explode_words(events: DataFrame) -> DataFrame:
    token_pattern = literal(r"(?U)\S+")
    words = f"concat(regexp_extract_all(text, {token_pattern}, 0), array({literal(_PRIOR_TOKEN)}))"
    return events.selectExpr("* EXCEPT (text)", f"explode_outer({words}) AS word")
