"""Predict which customers return within a year.

Training builds point-in-time features at an earlier cutoff and derives labels from later visits.
To prevent data leakage, it uses only data available on the prediction date.
"""

import logging
from datetime import date, timedelta
from math import ceil, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.dates import DAYS_PER_YEAR, days_since
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, scratch_folder

# Visit weights decay with age, so frequency is comparable across histories of different lengths.
HALF_LIFE_DAYS = DAYS_PER_YEAR

# Fallback when the training data lacks either class: frequent, recent visitors tend to return.
DEFAULT_WEIGHTS = {
    "intercept": 0.0,
    "absence": -3.0,
    "frequency": 1.0,
    "inactive": -1.0,
}

_WEIGHTS_KEY = "models.return_visit.weights"

logger = logging.getLogger(__name__)


def is_known_as_of(as_of: date) -> Column:
    """Check whether a staging row was loaded by ``as_of`` and has a consultation before it."""
    return (F.col("load_date") <= as_of) & (F.col("last_consulted_date") < as_of)


def get_customers_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's activity at ``as_of`` and whether they ``returned`` within a year."""
    visit_date = F.col("last_consulted_date")
    known_visit_date = F.when(is_known_as_of(as_of), visit_date)
    visits = history.groupBy("customer_id", visit_date).agg(
        F.max(known_visit_date).alias("seen"),
        F.max(F.when(F.col("is_active") == "I", known_visit_date)).alias("inactive"),
    )
    in_label_window = (visit_date >= as_of) & (
        visit_date < as_of + timedelta(DAYS_PER_YEAR)
    )
    # Cast to decimal so the sum is deterministic regardless of row order.
    weight = _exponential_decay(days_since("seen", as_of)).cast("decimal(10, 9)")
    customers = visits.groupBy("customer_id").agg(
        F.max("seen").alias("last_seen"),
        days_since(F.max("seen"), as_of).alias("days_away"),
        F.sum(weight).alias("visits"),
        F.max("inactive").alias("last_inactive"),
        (F.count_if(in_label_window) > 0).alias("returned"),
    )
    return customers.filter(F.col("last_seen").isNotNull())


def _exponential_decay(days: Column) -> Column:
    return F.pow(0.5, days / HALF_LIFE_DAYS)


def _build_features() -> dict[str, Column]:
    return {
        "absence": 1 - _exponential_decay(F.col("days_away")),
        "frequency": F.log1p("visits"),
        "inactive": F.col("last_inactive")
        .eqNullSafe(F.col("last_seen"))
        .cast("double"),
    }


def train(warehouse: Warehouse, history: DataFrame, as_of: date) -> None:
    """Fit a logistic regression on the data available at ``as_of`` and store its weights.

    The feature cutoff is one year earlier. For a short history it is the median consultation date,
    and the odds are scaled up to a year. If all customers or none returned, ``DEFAULT_WEIGHTS`` is
    stored instead.
    """
    features = _build_features()
    known_history = history.filter(is_known_as_of(as_of))
    median_age = known_history.agg(
        F.median(days_since("last_consulted_date", as_of))
    ).first()[0]
    lookback_days = min(ceil(median_age or 1), DAYS_PER_YEAR)
    training_df = get_customers_as_of(
        known_history, as_of - timedelta(lookback_days)
    ).select(
        F.col("returned").cast("double").alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    with scratch_folder(warehouse.spark) as scratch:
        training_df = materialize(training_df, scratch)
        if training_df.select("label").distinct().count() == 2:
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            model = LogisticRegression(regParam=0.01, tol=1e-5).fit(
                assembler.transform(training_df)
            )
            intercept = model.intercept + log(DAYS_PER_YEAR / lookback_days)
            weights = {
                "intercept": intercept,
                **dict(zip(features, model.coefficients)),
            }
        else:
            logger.warning(
                "the history before %s is too short to learn from; using a rule", as_of
            )
            weights = DEFAULT_WEIGHTS
    # Round for reproducibility: floating-point sums over partitions vary slightly between runs.
    warehouse.record(
        _WEIGHTS_KEY,
        {name: round(float(weight), 6) for name, weight in weights.items()},
    )


def predict(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Add ``return_probability`` to ``get_customers_as_of`` output using the stored model."""
    terms = {"intercept": F.lit(1.0), **_build_features()}
    log_odds = sum(
        terms[name] * weight
        for name, weight in warehouse.progress(_WEIGHTS_KEY).items()
    )
    return customers.withColumn("return_probability", 1 / (1 + F.exp(-log_odds)))
