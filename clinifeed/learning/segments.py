"""K-means customer segmentation by age, recency and frequency of consultation."""

import logging
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.dates import age_in_years, days_since
from clinifeed.session import run_concurrently
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, scratch_folder

NUM_INITIALIZATIONS = 4

_MIN_STDDEV = 1e-9
_KMEANS_PARAMS = {"tol": 0.01, "maxIter": 100}
_FEATURE_COLUMNS = ("age", "days_since_last_consulted", "consultation_days")
_MODEL_KEY = "models.segments"

logger = logging.getLogger(__name__)


def build_customer_features(history: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's age, recency and number of consultation days.

    Only rows with birth and consultation dates on or before ``as_of`` are used.
    """
    valid_df = history.filter(
        (F.col("dob") <= as_of) & (F.col("last_consulted_date") <= as_of)
    )
    return valid_df.groupBy("customer_id").agg(
        age_in_years(F.max_by("dob", "id"), as_of).alias("age"),
        days_since(F.max("last_consulted_date"), as_of).alias(
            "days_since_last_consulted"
        ),
        F.count_distinct("last_consulted_date").alias("consultation_days"),
    )


def _feature_expressions() -> list[Column]:
    return [
        F.col("age"),
        F.col("days_since_last_consulted"),
        F.log("consultation_days"),
    ]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(_feature_expressions(), means, stddevs)
    ]


def train(
    warehouse: Warehouse, customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means and store the scaling parameters and centroids.

    ``customers`` is read repeatedly and should be materialised.
    """
    means, stddevs = customers.agg(
        F.array(*(F.zeroifnull(F.avg(feature)) for feature in _feature_expressions())),
        F.array(
            *(F.zeroifnull(F.stddev_pop(feature)) for feature in _feature_expressions())
        ),
    ).first()
    centroids = [[0.0] * len(means)]
    if max(stddevs) > _MIN_STDDEV:
        features = array_to_vector(
            F.array(*_standardize_features(means, stddevs))
        ).alias("features")
        with scratch_folder(warehouse.spark) as scratch:
            weighted_points = materialize(
                customers.groupBy(*_FEATURE_COLUMNS).count(), scratch
            )
            centroids = _fit_centroids(
                weighted_points.select(features, "count"), num_segments, seed
            )
    warehouse.record(
        _MODEL_KEY, {"means": means, "spreads": stddevs, "centres": sorted(centroids)}
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from several k-means runs.

    A single run may converge to a poor local optimum. Customers with identical features are passed
    as one weighted point, so training time barely grows with the number of customers.
    """
    estimators = (
        KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed + run,
            initSteps=2 + run,
            **_KMEANS_PARAMS
        )
        for run in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _KMEANS_PARAMS["maxIter"]:
        logger.warning(
            "the segments were still moving after %d steps", best_model.summary.numIter
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def assign(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid, numbered in ascending order of age."""
    model = warehouse.progress(_MODEL_KEY)
    features = _standardize_features(model["means"], model["spreads"])
    distances = (
        F.struct(
            sum(
                (feature - coord) ** 2 for feature, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(model["centres"])
    )
    return customers.withColumn("segment", F.array_min(F.array(*distances))["segment"])
