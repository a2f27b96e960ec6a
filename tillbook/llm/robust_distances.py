"""Per-group Mahalanobis distances from minimum covariance determinant (MCD) estimates.

A group's estimate is the mean and covariance of the fraction of its rows whose covariance has the
smallest determinant, which makes it robust to the outliers it is meant to detect. It is computed
with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the rows nearest to the
current estimate and re-estimate, which never increases the determinant.

Each step is one aggregation over all rows. Rows are summed into narrow distance bins ("shells"), a
few hundred per group regardless of its size, and the nearest fraction is then selected bin by bin.
To support any number of groups, estimates stay in a DataFrame and matrices are inverted in SQL.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, count
from math import exp, lgamma, log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import stage

MAX_STEPS = 30
# Iteration stops once no group's log determinant decreases by more than this.
TOLERANCE = 0.01
REWEIGHTING_QUANTILE = 0.975

_SHELLS_PER_LOG = 32
_GROUPS_PER_TASK = 500
_CORE_SHARE, _CORE_STEPS = 0.2, 3
_IQR_TO_STDDEV_RATIO = 1.349


def add_robust_distances(
    points: DataFrame, std_floors: Sequence[float], support: float = 0.6
) -> DataFrame:
    """Add each row's squared ``distance`` from the reweighted estimate of its ``group``.

    Rows need finite features ``x0``, ``x1``, ... and an ``id`` used to salt skewed groups. The input
    is read in every step, so stage it first. Each estimate uses a fraction just over ``support`` of
    the group's rows. ``std_floors`` holds a standard deviation per feature whose square is added to
    the variance, keeping the covariance invertible when most rows are identical or a group is small.
    """
    if not 0.5 <= support < 1 or min(std_floors) <= 0:
        raise ValueError(
            "The support must be from 0.5 to under 1, and the floors positive."
        )
    builder = _MahalanobisSqlBuilder(
        std_floors, groups=points.select("group").distinct().count()
    )
    estimates = builder.starting_estimates(points)
    for _ in range(MAX_STEPS):
        estimates = builder.concentrate(points, estimates, support)
        if estimates.filter(f"earlier_log_det - log_det > {TOLERANCE}").isEmpty():
            break
    is_best_sql = (
        "row_number() OVER (PARTITION BY group ORDER BY log_det, start) = 1 AS lowest"
    )
    reweighted_df = builder.reweight(
        points, estimates.selectExpr("*", is_best_sql).filter("lowest"), support
    )
    return builder.with_distances(points, reweighted_df).select(
        *points.columns, "distance"
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the squared distance that contains the given fraction of normally distributed points."""
    low, high = 0.0, 100.0 + 10 * dimensions
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _chi_square_cdf(mid, dimensions) < probability
            else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dimensions: int) -> float:
    total = 0.0
    for power in count(dimensions / 2):
        term = exp(power * log(value / 2) - value / 2 - lgamma(power + 1))
        total += term
        if power > value and term < 1e-17:
            return total


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the correction for the variance lost by keeping only the nearest fraction of rows."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


class _MahalanobisSqlBuilder:
    """Builds the MCD estimation queries for a fixed number of dimensions.

    Aggregate columns are named ``n`` (row count), ``s0`` (feature sum) and ``s0_1`` (product sum).
    Estimate columns are ``m0`` (mean), ``c0_1`` (inverse covariance) and the covariance's ``log_det``.
    """

    def __init__(self, std_floors: Sequence[float], groups: int):
        self._floors = std_floors
        self._tasks = groups // _GROUPS_PER_TASK + 1
        self._axes = range(len(std_floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._terms = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self._axes}
        self._terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        self._sums = [
            expr(f"sum({term}) AS {name}") for name, term in self._terms.items()
        ]

    def starting_estimates(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: from all rows, and from a core near the medians.

        The small core excludes tight outlier clusters that a larger subset would converge to.
        """
        quartiles = (
            f"percentile_approx(x{i}, array(0.25, 0.5, 0.75)) AS q{i}"
            for i in self._axes
        )
        variance_sql = "pow((q{0}[2] - q{0}[0]) / " + f"{_IQR_TO_STDDEV_RATIO}, 2)"
        robust_df = (
            points.groupBy("group")
            .agg(*map(expr, quartiles))
            .selectExpr(
                "group",
                "0 AS start",
                *(f"q{i}[1] AS m{i}" for i in self._axes),
                *(
                    f"{variance_sql.format(i) if i == j else '0D'} AS c{i}_{j}"
                    for i, j in self._pairs
                ),
            )
        )
        empirical_df = self._moments(
            points.groupBy("group").agg(*self._sums), ["group", "1 AS start"]
        )
        core_df = self._inverted(robust_df)
        for _ in range(_CORE_STEPS):
            core_df = self.concentrate(points, core_df, _CORE_SHARE)
        initial_df = core_df.drop("earlier_log_det").unionByName(
            self._inverted(empirical_df)
        )
        return initial_df.withColumn("log_det", lit(float("inf")))

    def concentrate(
        self, points: DataFrame, estimates: DataFrame, support: float
    ) -> DataFrame:
        """Run one C-step: re-estimate from the nearest rows, giving the cutoff bin partial weight."""
        keys = ["group", "start", "earlier_log_det"]
        distance_bin = expr(
            f"floor({_SHELLS_PER_LOG} * ln(distance + 0.001D)) AS shell"
        )
        distances_df = self.with_distances(
            points, estimates.withColumn(keys[-1], col("log_det"))
        )
        bins_df = distances_df.groupBy(*keys, distance_bin).agg(*self._sums)

        partition_by = f"PARTITION BY {', '.join(keys)}"
        target_count = f"floor({support}D * sum(n) OVER ({partition_by})) + 1"
        preceding_count = f"sum(n) OVER ({partition_by} ORDER BY shell) - n"
        weighted_df = bins_df.selectExpr(
            "*", f"least(1D, ({target_count} - ({preceding_count})) / n) AS part"
        )
        sums = (expr(f"sum(part * {name}) AS {name}") for name in self._terms)
        return self._inverted(
            self._moments(weighted_df.filter("part > 0").groupBy(keys).agg(*sums), keys)
        )

    def reweight(
        self, points: DataFrame, estimates: DataFrame, support: float
    ) -> DataFrame:
        """Re-estimate from all rows that are inliers under the raw estimate."""
        dimensions = len(self._axes)
        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, dimensions)
        is_inlier = col("distance") <= cutoff * _consistency_factor(support, dimensions)
        sums_df = (
            self.with_distances(points, estimates)
            .filter(is_inlier)
            .groupBy("group")
            .agg(*self._sums)
        )
        scale = _consistency_factor(REWEIGHTING_QUANTILE, dimensions)
        return self._inverted(self._moments(sums_df, ["group"], scale))

    def with_distances(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        terms = (
            f"{1 + (i != j)}D * c{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        )
        joined_df = lookup_join(points, estimates, "group", spread_by="id")
        return joined_df.selectExpr(
            "*", f"greatest(0D, {' + '.join(terms)}) AS distance"
        )

    def _moments(
        self, sums_df: DataFrame, keys: list[str], scale: float = 1.0
    ) -> DataFrame:
        return sums_df.selectExpr(
            *keys,
            *(f"s{i} / n AS m{i}" for i in self._axes),
            *(
                f"{scale}D * (s{i}_{j} - s{i} * s{j} / n) / n AS c{i}_{j}"
                for i, j in self._pairs
            ),
        )

    def _inverted(self, moments_df: DataFrame) -> DataFrame:
        """Regularize the covariance, invert it with the sweep operator and stage the estimates."""
        upper_cols = {(i, j): f"c{i}_{j}" for i, j in self._pairs}
        other_cols = [
            name for name in moments_df.columns if name not in upper_cols.values()
        ]
        cov = upper_cols | {(j, i): name for (i, j), name in upper_cols.items()}

        def build_sweep_sql(i: int, j: int, k: int) -> str:
            if i == j == k:
                return f"-1D / {cov[k, k]}"
            if k in (i, j):
                return f"{cov[i, j]} / {cov[k, k]}"
            return f"{cov[i, j]} - {cov[i, k]} * {cov[k, j]} / {cov[k, k]}"

        diagonal = {
            cov[i, i]: col(cov[i, i]) + floor**2 for i, floor in enumerate(self._floors)
        }
        matrix_df = moments_df.withColumns(diagonal | {"log_det": lit(0.0)})
        for k in self._axes:
            entries = (
                f"{build_sweep_sql(i, j, k)} AS {name}"
                for (i, j), name in upper_cols.items()
            )
            matrix_df = matrix_df.selectExpr(
                *other_cols, f"log_det + ln({cov[k, k]}) AS log_det", *entries
            )
        # Sweeping every pivot yields the negated inverse.
        inverse = (f"-{name} AS {name}" for name in upper_cols.values())
        return stage(
            matrix_df.selectExpr(*other_cols, "log_det", *inverse).coalesce(self._tasks)
        )
