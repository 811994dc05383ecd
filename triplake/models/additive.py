"""Additive models over categorical features, fitted with group-by aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.operators.joins import lookup
from triplake.workspace import materialize, materialize_with_metric, scratch_folder


class Factor(NamedTuple):
    """A model term with one effect per combination of the features in ``keys``.

    ``doubt`` is the L2 regularization strength: the higher it is, the more rows are needed to support an effect.
    """

    keys: tuple[str, ...]
    doubt: float


class LinkFunction(NamedTuple):
    """A GLM link: the inverse link (``predict``), its derivative (``slope``) and the link itself (``invert``).

    ``slope`` takes the prediction as input, and ``invert`` converts the global mean to the intercept.
    """

    predict: Callable[[Column], Column]
    slope: Callable[[Column], Column]
    invert: Callable[[float], float]


LINEAR = LinkFunction(lambda score: score, lambda _: F.lit(1.0), lambda mean: mean)
LOGISTIC = LinkFunction(
    lambda score: 1 / (1 + F.exp(-score)),
    lambda probability: probability * (1 - probability),
    lambda mean: math.log((mean + 1e-9) / (1 - mean + 1e-9)),
)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept (``base``) plus one effect per factor. Categories not seen in training have zero effect."""

    features: Mapping[str, Column]
    link: LinkFunction
    base: float
    effects: Sequence[tuple[Factor, DataFrame]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        features: Mapping[str, Column],
        factors: Sequence[Factor],
        link: LinkFunction,
    ) -> AdditiveModel | None:
        """Fit a model of ``target`` on ``features``, which must be non-null. Return None if the input is empty.

        A single scan aggregates the input to a count and a mean per feature combination. Each factor in turn then takes
        a regularized Newton step on the aggregated residuals, so the cost of those steps doesn't grow with row count.
        """
        n, effects = F.col("n"), []
        grouped = df.withColumns(dict(features)).groupBy(*features)
        stats_df = grouped.agg(F.count("*").alias("n"), F.avg(target).alias("mean"))
        with scratch_folder(df.sparkSession) as scratch_dir:
            stats_df, global_mean = materialize_with_metric(
                stats_df, F.try_divide(F.sum(n * F.col("mean")), F.sum(n)), scratch_dir
            )
            if global_mean is None:
                return None
            stats_df = stats_df.withColumn("score", F.lit(link.invert(global_mean)))
            predicted = link.predict(F.col("score"))
            for factor in factors:
                newton_step = F.sum(n * (F.col("mean") - predicted)) / (
                    F.sum(n * link.slope(predicted)) + factor.doubt
                )
                effect_df = materialize(
                    stats_df.groupBy(*factor.keys).agg(newton_step.alias("effect"))
                )
                effects.append((factor, effect_df))
                stats_df = _add_effect(stats_df, factor, effect_df)
        return cls(features, link, link.invert(global_mean), effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the prediction added as ``output_col``."""
        scored_df = df.withColumns({**self.features, "score": F.lit(self.base)})
        for factor, effect_df in self.effects:
            scored_df = _add_effect(scored_df, factor, effect_df)
        return scored_df.select(
            *df.columns, self.link.predict(F.col("score")).alias(output_col)
        )


def _add_effect(df: DataFrame, factor: Factor, effect_df: DataFrame) -> DataFrame:
    score = F.col("score") + F.coalesce("effect", F.lit(0.0))
    return (
        lookup(df, effect_df, factor.keys, "left")
        .withColumn("score", score)
        .drop("effect")
    )
