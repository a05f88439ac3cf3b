"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark functions.

The estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the smallest
determinant, which makes it robust to outliers outside that subset. It is found by concentration steps, or C-steps
(Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator", 1999): refit on the
points nearest to the current estimate, which never increases the determinant. The initial estimate uses per-axis
medians and quartiles. Ridge regularization keeps the matrix invertible when most points share a value on some axis.

No step sorts or collects a group's points. Tasks pre-aggregate moments into narrow distance bins, and the nearest
bins are then summed, so the work per group in a single task is bounded by the number of bins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.joins import is_small, join_lookup
from lotledger.session import materialize

# Number of bins per unit of log(1 + squared distance).
_HISTOGRAM_BINS = 64
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for grouped points.

    ``min_spreads`` is the minimum standard deviation per axis, and ``support`` is the fraction of points used.
    Initial quartiles are approximated from histograms with bin width ``resolution``. Iteration stops when every
    group's log-determinant changes by less than ``tolerance``, or after ``max_steps``.
    """

    min_spreads: tuple[float, ...]
    support: float = 0.6
    resolution: float = 0.01
    tolerance: float = 0.001
    max_steps: int = 20

    def fit(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``n_points``, ``center`` and ``precision`` per group of a materialized table of ``point`` arrays.

        The result gets a broadcast hint only if its measured size is small enough.
        """
        estimates = materialize(self._start(points, keys))
        join_hint = "broadcast" if is_small(estimates) else "merge"
        for _ in range(self.max_steps):
            estimates = materialize(
                self._concentrate(
                    join_lookup(points, estimates.hint(join_hint), keys), keys
                )
            )
            if estimates.where(F.abs("change") >= self.tolerance).count() == 0:
                break
        return estimates.select(*keys, "n_points", "center", "precision").hint(
            join_hint
        )

    def squared_distance(
        self, point: Column, center: Column, precision: Column
    ) -> Column:
        """Return the squared Mahalanobis distance."""
        deltas = [point[i] - center[i] for i in self._axes]
        return sum(
            (1 if i == j else 2) * precision[i][j] * deltas[i] * deltas[j]
            for i, j in self._axis_pairs
        )

    @property
    def _axes(self) -> range:
        return range(len(self.min_spreads))

    @property
    def _axis_pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(self._axes, 2))

    def _start(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        values = points.select(*keys, F.posexplode("point").alias("axis", "value"))
        rounded = F.rint(F.col("value") / self.resolution) * self.resolution
        axis_window = Window.partitionBy(*keys, "axis")
        histograms = (
            values.groupBy(*keys, "axis", rounded.alias("value"))
            .count()
            .withColumn("n_points", F.sum("count").over(axis_window))
            .withColumn(
                "reached",
                F.sum("count").over(axis_window.orderBy("value")) / F.col("n_points"),
            )
        )

        def quantile(axis: int, probability: float) -> Column:
            return F.min(
                F.when(
                    (F.col("axis") == axis) & (F.col("reached") >= probability),
                    F.col("value"),
                )
            )

        axis_quartiles = (
            F.array(*(quantile(axis, p) for p in (0.25, 0.5, 0.75)))
            for axis in self._axes
        )
        quartiles_df = histograms.groupBy(*keys, "n_points").agg(
            F.array(*axis_quartiles).alias("quartiles")
        )
        quartiles = F.col("quartiles")

        def covariance(i: int, j: int) -> Column:
            return (
                ((quartiles[i][2] - quartiles[i][0]) / _NORMAL_IQR) ** 2
                if i == j
                else F.lit(0.0)
            )

        center = F.array(*(quartiles[i][1] for i in self._axes))
        return quartiles_df.select(
            *keys, "n_points", center.alias("center"), self._inverted(covariance)
        )

    def _concentrate(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        point = F.col("point")
        squared_distance = self.squared_distance(
            point, F.col("center"), F.col("precision")
        )
        moments = {f"m{i}": point[i] for i in self._axes}
        moments |= {f"m{i}_{j}": point[i] * point[j] for i, j in self._axis_pairs}
        bins = points.groupBy(
            *keys, F.floor(F.log1p(squared_distance) * _HISTOGRAM_BINS).alias("band")
        ).agg(
            F.count("*").alias("size"),
            F.max("n_points").alias("n_points"),
            F.max("log_determinant").alias("before"),
            *(F.sum(value).alias(name) for name, value in moments.items()),
        )
        # The bin that contains the support cutoff gets a fractional weight.
        support_size = F.col("n_points") * self.support
        preceding_count = F.sum("size").over(
            Window.partitionBy(*keys).orderBy("band")
        ) - F.col("size")
        bin_fraction = F.least(
            F.lit(1.0),
            F.greatest(F.lit(0.0), (support_size - preceding_count) / F.col("size")),
        )
        means = (
            bins.withColumn("weight", bin_fraction / support_size)
            .groupBy(*keys, "n_points", "before")
            .agg(
                *(F.sum(F.col("weight") * F.col(name)).alias(name) for name in moments)
            )
        )
        # Consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
        n_dims = len(self._axes)
        correction = self.support / chi_squared_cdf(
            chi_squared_quantile(self.support, n_dims), n_dims + 2
        )

        def covariance(i: int, j: int) -> Column:
            return correction * (
                F.col(f"m{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}")
            )

        center = F.array(*(f"m{i}" for i in self._axes))
        estimates = means.select(
            *keys,
            "n_points",
            "before",
            center.alias("center"),
            self._inverted(covariance),
        )
        return estimates.withColumn(
            "change", F.col("log_determinant") - F.col("before")
        ).drop("before")

    def _inverted(self, covariance: Callable[[int, int], Column]) -> Column:
        """Compute ``precision`` and ``log_determinant`` of the ridge-regularized matrix by Gauss-Jordan elimination."""
        regularized = [
            [covariance(i, j) + (i == j) * self.min_spreads[i] ** 2 for j in self._axes]
            for i in self._axes
        ]

        def make_state(matrix: Column, log_determinant: Column) -> Column:
            return F.struct(
                matrix.alias("precision"), log_determinant.alias("log_determinant")
            )

        def eliminate(acc: Column, k: Column) -> Column:
            matrix = acc.precision
            pivot = matrix[k][k]

            def update_entry(i: Column, j: Column) -> Column:
                return (
                    F.when((i == k) & (j == k), 1 / pivot)
                    .when(i == k, matrix[i][j] / pivot)
                    .when(j == k, -matrix[i][j] / pivot)
                    .otherwise(matrix[i][j] - matrix[i][k] * matrix[k][j] / pivot)
                )

            updated_matrix = F.transform(
                matrix, lambda row, i: F.transform(row, lambda _, j: update_entry(i, j))
            )
            return make_state(updated_matrix, acc.log_determinant + F.log(pivot))

        initial_state = make_state(
            F.array(*(F.array(*row) for row in regularized)), F.lit(0.0)
        )
        return F.inline(
            F.array(F.aggregate(F.lit(list(self._axes)), initial_state, eliminate))
        )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the power series of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1)
        for n in range(int(value) + 100)
    )
    return sum(map(math.exp, log_terms)) if value > 0 else 0.0


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert the chi-squared CDF by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
