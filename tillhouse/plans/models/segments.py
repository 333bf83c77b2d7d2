"""Customer segmentation using k-means on log-transformed, standardised recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans.customers.value import buyers
from tillhouse.session import create_local_df
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop

FEATURE_COLUMNS = ("recency_days", "orders", "revenue")
CENTROID_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, deviation array<double>"
)


def _log_features() -> list[Column]:
    return [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    ]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (value - mean) / stddev
        for value, mean, stddev in zip(_log_features(), means, stddevs)
    ]


def fit_segments(customers: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Fit k-means and return each segment's centroid and scaling parameters, numbered by ascending revenue."""
    features = _log_features()
    count, means, stddevs = customers.agg(
        F.count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    centroids = []
    if count:
        stddevs = [stddev or 1.0 for stddev in stddevs]
        points = customers.select(
            array_to_vector(array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        model = KMeans(k=segments, seed=seed, maxIter=40, tol=0.005).fit(points)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=lambda coords: coords[-1],
        )
    rows = [
        (segment, centroid, means, stddevs)
        for segment, centroid in enumerate(centroids)
    ]
    return create_local_df(customers.sparkSession, rows, CENTROID_SCHEMA)


def assign_segments(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest centroid. Also works for customers not seen during training."""
    candidates = []
    for segment, centroid, means, stddevs in centroids.collect():
        squared_distance = sum(
            (x - coord) ** 2
            for x, coord in zip(_standardize_features(means, stddevs), centroid)
        )
        candidates.append(
            struct(squared_distance.alias("distance"), lit(segment).alias("segment"))
        )
    nearest_segment = (
        array_min(array(*candidates))["segment"]
        if candidates
        else lit(None).cast("int")
    )
    return customers.withColumn("segment", nearest_segment)


def customer_segments(
    spark: SparkSession, source: str, target: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster buyers by their RFM features and write the centroids to ``segment_centres``."""
    customers = cast_decimals_to_double(buyers(Shop.at(spark, source)))
    centroid_table = (
        Warehouse(spark, target)
        .table("segment_centres")
        .replace(fit_segments(customers, segments))
    )
    return assign_segments(customers, centroid_table.read())
