"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillbook.functions.money import coalesce_zero
from tillbook.reports.customers import aggregate_customer_metrics
from tillbook.sources.scratch import create_local_df

RFM_COLUMNS = ("recency_days", "order_count", "total_spent")


@dataclass(frozen=True)
class SegmentationModel:
    """Cluster centroids over the log-transformed, standardised ``RFM_COLUMNS``."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...] = ((0.0, 0.0, 0.0),)

    def point(self) -> list[Column]:
        """Return a customer's standardised features. A zero-variance metric maps to 0."""
        return [
            (_log_transform(column) - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for column, mean, stddev in zip(RFM_COLUMNS, self.means, self.deviations)
        ]

    def segment(self) -> Column:
        """Return the index of the nearest centroid."""
        features = self.point()
        distances = [
            sum(((x - c) * (x - c) for x, c in zip(features, centroid)), lit(0.0))
            for centroid in self.centres
        ]
        indexed_distances = (
            struct(d.alias("distance"), lit(i).alias("n"))
            for i, d in enumerate(distances)
        )
        return array_min(array(*indexed_distances))["n"]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment and metric, including the centroid in the original units."""
        rows = [
            (segment_id, *values)
            for segment_id, centroid in enumerate(self.centres)
            for values in zip(RFM_COLUMNS, centroid, self.means, self.deviations)
        ]
        schema = (
            "segment int, measure string, centre double, mean double, deviation double"
        )
        unscaled_centroid = expm1(col("mean") + col("centre") * col("deviation"))
        return create_local_df(spark, rows, schema).withColumn(
            "typical_value", unscaled_centroid
        )


def compute_rfm_metrics(
    customers: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Compute ``RFM_COLUMNS`` from dated orders, for each known customer with at least one."""
    metrics = aggregate_customer_metrics(orders.filter(col("order_date").isNotNull()))
    days_since_last_order = datediff(lit(today), col("last_order").cast("date"))
    return metrics.join(customers, "customer_id", "left_semi").select(
        "customer_id",
        greatest(days_since_last_order, lit(0)).alias("recency_days"),
        "order_count",
        coalesce_zero("total_spent").alias("total_spent"),
    )


def fit_segments(rfm_df: DataFrame, num_segments: int, seed: int) -> SegmentationModel:
    """Fit up to ``num_segments`` centroids, numbered in ascending order of spend."""
    log_metrics = [_log_transform(column) for column in RFM_COLUMNS]
    count, means, stddevs = rfm_df.agg(
        F.count("*"),
        array(*(coalesce_zero(avg(metric)) for metric in log_metrics)),
        array(*(coalesce_zero(stddev_pop(metric)) for metric in log_metrics)),
    ).first()
    scaler = SegmentationModel(tuple(means), tuple(stddevs))
    if not count:
        return scaler
    features_df = rfm_df.select(
        array_to_vector(array(*scaler.point())).alias("features")
    )
    kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(
        features_df
    )
    centroids = sorted(
        (tuple(map(float, c)) for c in kmeans_model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    return SegmentationModel(scaler.means, scaler.deviations, tuple(centroids))


def _log_transform(column: str) -> Column:
    return log1p(greatest(column, lit(0)))
