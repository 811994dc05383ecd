"""Robust linear regression that estimates meter rates from observed fares."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.operators.trips import (
    has_plausible_distance,
    has_plausible_duration,
    trip_seconds,
)
from triplake.rulesets import RATE_CODES

MAX_FARE = 500

_OTHER_CODE = 0
# Huber threshold: beyond this, a fare's weight is inversely proportional to its absolute residual.
_RESIDUAL_SCALE = 2.0
# Shrinks each rate code's base fare, price per mile and price per minute toward the global coefficients.
_RIDGE_PENALTY = np.diag([0.01, 1.0, 25.0])


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a plausible distance, duration and fare."""
    fare = F.col("fare_amount")
    return trips.filter(
        has_plausible_distance()
        & has_plausible_duration()
        & (fare > 0)
        & (fare <= MAX_FARE)
    )


@dataclass(frozen=True)
class FareModel:
    """Global and per-rate-code coefficients: base fare, price per mile and price per minute."""

    overall: tuple[float, ...]
    by_code: dict[int, tuple[float, ...]]

    @classmethod
    def fit(cls, trips: DataFrame, n_iterations: int = 2) -> FareModel | None:
        """Fit on valid trips by iteratively reweighted least squares, or return None if there are none.

        Each iteration computes twelve sums per rate code in one scan. Iterations after the first downweight outliers
        such as mistyped fares.
        """
        model = None
        for _ in range(n_iterations):
            residual = (
                F.abs(F.col("fare_amount") - model.predict()) if model else F.lit(0.0)
            )
            equations = _build_normal_equations(
                trips, _RESIDUAL_SCALE / F.greatest(residual, F.lit(_RESIDUAL_SCALE))
            )
            if not equations:
                return None
            overall = _solve(sum(equations.values()), prior=(0.0, 0.0, 0.0))
            model = cls(
                overall,
                {
                    code: _solve(matrix, prior=overall)
                    for code, matrix in equations.items()
                },
            )
        return model

    def predict(self) -> Column:
        """Predict the fare from distance, duration and rate code. Unseen codes use the global coefficients."""

        def get_coefficient(index: int) -> Column:
            cases = (
                F.when(_rate_code() == code, coefficients[index])
                for code, coefficients in self.by_code.items()
            )
            return F.coalesce(*cases, F.lit(self.overall[index]))

        return sum(
            get_coefficient(index) * feature
            for index, feature in enumerate(_feature_columns())
        )


def _rate_code() -> Column:
    return F.when(
        F.col("rate_code_id").isin(*RATE_CODES), F.col("rate_code_id")
    ).otherwise(_OTHER_CODE)


def _feature_columns() -> list[Column]:
    return [F.lit(1.0), F.col("trip_distance"), trip_seconds() / 60]


def _build_normal_equations(trips: DataFrame, weight: Column) -> dict[int, np.ndarray]:
    """Return each rate code's normal equations as an augmented matrix whose last column is the right-hand side."""
    names = ["base", "miles", "minutes"]
    df = trips.select(_rate_code(), weight, *_feature_columns(), "fare_amount").toDF(
        "code", "weight", *names, "fare"
    )
    sums = (
        F.expr(f"sum(weight * {left} * {right})")
        for left in names
        for right in [*names, "fare"]
    )
    return {
        code: np.reshape(values, (3, 4))
        for code, *values in sorted(df.groupBy("code").agg(*sums).collect())
    }


def _solve(matrix: np.ndarray, prior: tuple[float, ...]) -> tuple[float, ...]:
    coefficients = np.linalg.solve(
        matrix[:, :3] + _RIDGE_PENALTY, matrix[:, 3] + _RIDGE_PENALTY @ prior
    )
    return tuple(coefficients.round(6).tolist())
