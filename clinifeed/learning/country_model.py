"""Predict a row's country from its state and doctor.

The model is a table of label counts that grows with the number of doctors, so it is applied with
joins. A frequent practice (state and doctor pair) is scored on its own counts. A rare or unseen one
backs off to the separate state and doctor distributions, and finally to the country prior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.functions.text import has_text, strip
from clinifeed.operators.joins import skew_safe_join
from clinifeed.operators.routing import filter_routable
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, new_folder

MODEL_TABLE = "country_model"

# Smoothing strength: the weight of the prior as an equivalent number of observed rows.
PRIOR_PSEUDOCOUNT = 2.0

_LABELS_KEY = "models.country.labels"
_PRACTICE, _STATE, _DOCTOR, _OVERALL = range(4)


def train(warehouse: Warehouse, history: DataFrame, countries: Countries) -> None:
    """Train on the routable rows of ``history`` and store the model."""
    codes = countries.codes
    label_counts = (
        filter_routable(history, countries)
        .groupBy("state", "dr_name", "country_code")
        .count()
    )
    count_exprs = (
        F.sum(F.when(F.col("country_code") == c, F.col("count")).otherwise(0))
        for c in codes
    )
    model = (
        _add_features(label_counts)
        .cube("_state", "_doctor")
        .agg(
            F.grouping_id().alias("level"),
            F.array(*count_exprs).cast("array<bigint>").alias("counts"),
        )
    )
    with warehouse.transaction():
        overall = (
            warehouse.replace(MODEL_TABLE, model)
            .filter(F.col("level") == _OVERALL)
            .first()
        )
        warehouse.record(
            _LABELS_KEY, dict(zip(codes, overall.counts)) if overall else {}
        )


def predict_country(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Add ``suggested_code`` and ``confidence`` using the stored model.

    Both are null if the training set was empty.
    """
    label_counts = warehouse.progress(_LABELS_KEY)
    if not label_counts:
        null_col = F.lit(None)
        return rows.withColumns(
            {
                "suggested_code": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    features_df = _add_features(rows)
    scored = _score(
        features_df.select("_state", "_doctor").distinct(),
        warehouse.read(MODEL_TABLE),
        label_counts,
    )
    scored = materialize(scored, new_folder(warehouse.spark, "practice-scores"))
    keyed = features_df.select("*", _practice())
    predictions = skew_safe_join(keyed, scored, "_practice", "left", spread_by="id")
    return predictions.select(*rows.columns, "suggested_code", "confidence")


def _score(
    practices: DataFrame, model: DataFrame, label_counts: dict[str, int]
) -> DataFrame:
    for name, level, keys in (
        ("of_state", _STATE, ["_state"]),
        ("of_doctor", _DOCTOR, ["_doctor"]),
        ("of_practice", _PRACTICE, ["_state", "_doctor"]),
    ):
        counts = model.filter(F.col("level") == level).select(
            *keys, F.col("counts").alias(name)
        )
        practices = practices.join(counts, keys, "left")
    prior = F.lit(
        [count / sum(label_counts.values()) for count in label_counts.values()]
    )
    lift = F.zip_with(_smooth_counts(prior, "of_state"), prior, F.try_divide)
    backoff_weights = F.zip_with(
        _smooth_counts(prior, "of_doctor"), lift, lambda a, b: F.zeroifnull(a * b)
    )
    max_prob = F.array_max("chances")
    code = F.element_at(
        F.lit(list(label_counts)), F.array_position("chances", max_prob).cast("int")
    )
    return (
        practices.transform(_add_probabilities, backoff_weights)
        .transform(_add_probabilities, _smooth_counts(F.col("chances"), "of_practice"))
        .select(_practice(), code.alias("suggested_code"), max_prob.alias("confidence"))
    )


def _practice() -> Column:
    """Combine state and doctor into a single null-safe join key."""
    return F.struct("_state", "_doctor").alias("_practice")


def _add_features(rows: DataFrame) -> DataFrame:
    state, doctor = (
        F.when(has_text(name), strip(name)) for name in ("state", "dr_name")
    )
    return rows.withColumns({"_state": state, "_doctor": doctor})


def _smooth_counts(prior: Column, counts_col: str) -> Column:
    """Add prior pseudocounts to the per-country counts, or return the prior if they are null."""
    weights = F.zip_with(
        counts_col, prior, lambda count, prob: count + PRIOR_PSEUDOCOUNT * prob
    )
    return F.coalesce(weights, prior)


def _add_probabilities(rows: DataFrame, weights: Column) -> DataFrame:
    return (
        rows.withColumn("weights", weights)
        .withColumn("total", F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x))
        .withColumn(
            "chances", F.transform("weights", lambda weight: weight / F.col("total"))
        )
    )
