"""Named jobs that train a model on a data directory and score with the stored model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.countries import DEFAULT_COUNTRIES, Countries
from clinifeed.learning import country_model, return_model, segments, unusual_files
from clinifeed.learning.forecast import forecast_monthly_volume
from clinifeed.operators.routing import country_code
from clinifeed.sources import inputs
from clinifeed.sources.inputs import AS_OF
from clinifeed.sources.warehouse import Warehouse


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the processed, routable rows and predict a country for all remaining rows."""
    history = inputs.staging_rows(spark, data_dir)
    countries = inputs.countries(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    country_model.train(warehouse, history.filter("processed"), countries)
    labelled = history.withColumn("known_code", country_code(countries))
    scoring_df = labelled.filter(~F.col("processed") | F.col("known_code").isNull())
    predictions = country_model.predict_country(warehouse.reopened(), scoring_df)
    return predictions.select("id", "known_code", "suggested_code", "confidence")


def predict_return_visit(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict, as of ``day``, which customers return within a year, alongside actual outcomes."""
    history = inputs.staging_rows(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    return_model.train(warehouse, history, day)
    scored = return_model.predict(
        warehouse.reopened(), return_model.get_customers_as_of(history, day)
    )
    return scored.select("customer_id", "last_seen", "returned", "return_probability")


def segment_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by age, recency and frequency of consultation."""
    warehouse = Warehouse.fresh(spark)
    features_df = segments.build_customer_features(
        inputs.staging_rows(spark, data_dir), as_of
    )
    customers = warehouse.replace("customer_activity", features_df)
    segments.train(warehouse, customers)
    return segments.assign(warehouse.reopened(), customers)


def forecast_country_volume(
    spark: SparkSession, data_dir: str, first_month: date = date(2023, 7, 1)
) -> DataFrame:
    """Forecast each country's monthly consultations six months ahead, alongside actuals."""
    return forecast_monthly_volume(inputs.routable_rows(spark, data_dir), first_month)


def flag_unusual_files(
    spark: SparkSession, data_dir: str, countries: Countries = DEFAULT_COUNTRIES
) -> DataFrame:
    """Score each file's size, missing values and country mix against its sender's baseline."""
    files = inputs.feed_files(spark, data_dir)
    lines = inputs.feed_lines(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    features_df = warehouse.replace(
        "file_profiles", unusual_files.build_file_features(files, lines, countries)
    )
    unusual_files.train(warehouse, features_df, countries)
    return unusual_files.score(warehouse.reopened(), features_df)
