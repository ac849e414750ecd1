"""Predict ride duration from the pickup location, drop-off location and start time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import array_sql
from quadrat.functions.geometry import Point, distance

# 24 hourly slots for weekdays, followed by 24 for weekends.
SLOTS = 48
SLOT_SQL = "hour(ts) + if(weekday(ts) >= 5, 24, 0)"

# ``length`` includes a fixed offset, in degrees, for pickup and drop-off overhead.
DISTANCE_OFFSET = 0.005
FEATURE_SQL = (
    "1D",
    "ln(length)",
    "ln(length) * ln(length)",
    "abs(x - to_x) / length",
    "abs(y - to_y) / length",
)
FEATURE_PENALTY = 1e-3
SLOT_PENALTY = 2.0
MAX_DURATION_SECONDS = 86_400


@dataclass(frozen=True)
class DurationModel:
    """A ridge regression of log duration on distance and direction, with an effect per time slot.

    Fitting on the log scale targets the typical ride and limits the influence of outliers, such as
    a meter left running.
    """

    weights: tuple[float, ...]
    slot_effects: tuple[float, ...]

    @classmethod
    def fit(cls, rides: DataFrame) -> DurationModel:
        """Fit the model on ``ts``, ``x``, ``y``, ``to_x``, ``to_y`` and positive ``seconds``.

        A single scan aggregates the normal equations per slot; only those 48 rows are collected.
        """
        n_features = len(FEATURE_SQL)
        term_cols = [f"term_{i}" for i in range(n_features + 1)]
        training_df = _with_length(rides).selectExpr(
            SLOT_SQL, *FEATURE_SQL, "ln(seconds)"
        )
        product_sums = (
            F.expr(f"sum({a} * {b})") for a in term_cols[:n_features] for b in term_cols
        )
        slot_sums = (
            training_df.toDF("slot", *term_cols)
            .groupBy("slot")
            .agg(*product_sums)
            .collect()
        )

        gram = np.diag([FEATURE_PENALTY] * n_features + [SLOT_PENALTY] * SLOTS)
        rhs = np.zeros(n_features + SLOTS)
        # Within a slot, the slot indicator equals the intercept feature.
        feature_indices = [*range(n_features), 0]
        for slot, *sums in sorted(slot_sums):
            block = np.reshape(sums, (n_features, n_features + 1))
            coef_indices = [*range(n_features), n_features + slot]
            gram[np.ix_(coef_indices, coef_indices)] += block[
                np.ix_(feature_indices, feature_indices)
            ]
            rhs[coef_indices] += block[feature_indices, n_features]
        coefs = np.linalg.solve(gram, rhs).tolist()
        return cls(tuple(coefs[:n_features]), tuple(coefs[n_features:]))

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, clamped between one second and one day."""
        linear_sql = " + ".join(
            f"{w!r}D * {feature}" for w, feature in zip(self.weights, FEATURE_SQL)
        )
        slot_effect_sql = f"{array_sql(self.slot_effects, 'DOUBLE')}[{SLOT_SQL}]"
        seconds_sql = f"least(greatest(exp({linear_sql} + {slot_effect_sql}), 1), {MAX_DURATION_SECONDS})"
        return _with_length(rides).selectExpr(
            *rides.columns, f"{seconds_sql} AS predicted_seconds"
        )


def _with_length(rides: DataFrame) -> DataFrame:
    return rides.withColumn(
        "length", distance(Point.of(), Point.of("to_x", "to_y")) + DISTANCE_OFFSET
    )
