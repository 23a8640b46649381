"""Tests that evaluate the models on held-out data."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinifeed import DEFAULT_COUNTRIES
from clinifeed.learning import country_model, queries, return_model, segments
from clinifeed.learning.forecast import forecast_monthly_volume
from clinifeed.sources import inputs
from tests.support import (
    HEADER,
    RUN_DATE,
    to_multiset,
    connect_duckdb,
    run_reference_sql,
    make_data_line,
    parametrize_data_dirs,
    staged,
    make_staging_df,
    values,
    write_tables,
)

ALL_SIZES = ("small", "typical", "large")
SHORT_HISTORIES = ("since_2021", "since_2022")


def write_history_since(year, source_dir, output_dir):
    with connect_duckdb(source_dir) as connection:
        recent_rows = connection.sql(
            f"FROM staging_rows WHERE year(last_consulted_date) >= {year}"
        )
        recent_rows.write_parquet(inputs.path(write_tables(output_dir), "staging_rows"))
    return str(output_dir)


@pytest.fixture(scope="module")
def since_2021_data(large_data, tmp_path_factory):
    return write_history_since(2021, large_data, tmp_path_factory.mktemp("history"))


@pytest.fixture(scope="module")
def since_2022_data(large_data, tmp_path_factory):
    return write_history_since(2022, large_data, tmp_path_factory.mktemp("history"))


@parametrize_data_dirs(*ALL_SIZES)
def test_country_predictions_beat_majority_class_baseline_and_are_calibrated(
    spark, data_dir
):
    rows = (
        queries.infer_missing_country(spark, data_dir)
        .filter("known_code IS NOT NULL")
        .collect()
    )
    [(majority_code,)] = run_reference_sql(
        data_dir,
        "SELECT mode(country_code) FROM ({{operators/routable_rows}}) WHERE processed",
    )
    error_count = sum(row.suggested_code != row.known_code for row in rows)
    assert error_count <= 0.6 * sum(majority_code != row.known_code for row in rows)
    mean_confidence = np.mean([row.confidence for row in rows])
    assert mean_confidence == pytest.approx(1 - error_count / len(rows), abs=0.05)


@parametrize_data_dirs("typical", "awkward")
def test_every_non_training_row_gets_a_country_code_seen_in_training(spark, data_dir):
    labelled_sql = (
        "SELECT id, country_code, processed FROM ({{operators/routable_rows}})"
    )
    training_codes = {
        code
        for _, code, processed in run_reference_sql(data_dir, labelled_sql)
        if processed
    }
    non_training_rows = run_reference_sql(
        data_dir,
        f"""SELECT id, country_code FROM staging_rows s LEFT JOIN ({labelled_sql}) USING (id)
        WHERE NOT s.processed OR country_code IS NULL""",
    )
    rows = queries.infer_missing_country(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(non_training_rows)
    assert all(
        row.suggested_code in training_codes and 0 <= row.confidence <= 1
        for row in rows
    )


def test_country_predictions_use_hierarchical_fallback_and_ignore_input_country(
    spark, warehouse
):
    training_rows = [
        staged(n, state="VIC", dr_name="Ito", country="AU") for n in range(10)
    ]
    training_rows += [
        staged(n, state="TX", dr_name="Orr", country="USA") for n in range(10, 40)
    ]
    country_model.train(
        warehouse, make_staging_df(spark, training_rows), DEFAULT_COUNTRIES
    )
    features = [("VIC", "Ito"), ("VIC", None), ("new", "Ito"), (None, None)]
    test_rows = [
        staged(n, state=state, dr_name=doctor, country="IND")
        for n, (state, doctor) in enumerate(features)
    ]
    predictions_df = country_model.predict_country(
        warehouse.reopened(), make_staging_df(spark, test_rows)
    )
    assert values(predictions_df, "id", "suggested_code") == list(
        enumerate(["AU", "AU", "AU", "USA"])
    )


def test_country_prediction_is_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, staging_rows=[staged()])
    predictions = queries.infer_missing_country(spark, data_dir).collect()
    assert to_multiset(predictions) == to_multiset([(1, "AU", None, None)])


@parametrize_data_dirs(*ALL_SIZES, *SHORT_HISTORIES)
def test_return_model_meets_auc_threshold_and_matches_observed_return_rate(
    spark, data_dir
):
    rows = queries.predict_return_visit(spark, data_dir).collect()
    probabilities = np.array([row.return_probability for row in rows])
    returned = np.array([row.returned for row in rows])
    negative_scores = np.sort(probabilities[~returned])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, probabilities[returned], side)
        for side in ("left", "right")
    )
    assert doubled_ranks.mean() / 2 / len(negative_scores) >= 0.7
    assert probabilities.mean() == pytest.approx(returned.mean(), abs=0.15)


@parametrize_data_dirs("typical", "awkward")
def test_every_known_customer_gets_a_return_probability(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT customer_id, max(last_consulted_date) FILTER (
                load_date <= '2023-01-01' AND last_consulted_date < '2023-01-01') AS last_seen,
            count(*) FILTER (year(last_consulted_date) = 2023) > 0
        FROM staging_rows GROUP BY customer_id HAVING last_seen IS NOT NULL""",
    )
    rows = queries.predict_return_visit(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.return_probability <= 1 for row in rows)


def test_rows_unknown_at_cutoff_do_not_leak_into_predictions(
    spark, warehouse, typical_data
):
    cutoff_date = date(2023, 1, 1)
    history_df = inputs.staging_rows(spark, typical_data)

    def train_and_predict(df):
        return_model.train(warehouse, df, cutoff_date)
        predictions_df = return_model.predict(
            warehouse, return_model.get_customers_as_of(df, cutoff_date)
        )
        return values(predictions_df, "customer_id", "return_probability")

    point_in_time_df = history_df.filter(
        return_model.is_known_as_of(cutoff_date)
    ).repartition(5)
    assert train_and_predict(point_in_time_df) == train_and_predict(history_df)


@parametrize_data_dirs(*ALL_SIZES)
def test_segmentation_has_low_inertia_and_assigns_customers_to_nearest_centroid(
    spark, data_dir
):
    rows = np.array(
        [row[1:] for row in queries.segment_customers(spark, data_dir).collect()]
    )
    features, labels = np.c_[rows[:, :2], np.log(rows[:, 2])], rows[:, 3]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


@parametrize_data_dirs("typical", "awkward")
def test_segmentation_features_match_reference_sql(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        """SELECT customer_id, (DATE '2024-01-01' - arg_max(dob, id)) // 365,
            DATE '2024-01-01' - max(last_consulted_date), count(DISTINCT last_consulted_date)
        FROM staging_rows WHERE dob <= '2024-01-01' AND last_consulted_date <= '2024-01-01'
        GROUP BY customer_id""",
    )
    assert to_multiset(
        queries.segment_customers(spark, data_dir).drop("segment").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("different_points", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, warehouse, different_points
):
    customers_df = spark.range(500).selectExpr(
        f"least(id, {different_points - 1}) AS age",
        "7 AS days_since_last_consulted",
        "3 AS consultation_days",
    )
    segments.train(warehouse, customers_df)
    assignments_df = segments.assign(warehouse.reopened(), customers_df).distinct()
    assert values(assignments_df, "age", "segment") == [
        (n, n) for n in range(different_points)
    ]


def _get_monthly_actuals(data_dir):
    return run_reference_sql(
        data_dir,
        """SELECT country_code, make_date(2023, month, 1) AS month_start,
            count(*) FILTER (date_trunc('month', last_consulted_date) = make_date(2023, month, 1)),
            count(*) FILTER (date_trunc('month', last_consulted_date) = make_date(2022, month, 1))
        FROM (SELECT *, unnest(range(7, 13)) AS month FROM ({{operators/routable_rows}}))
        GROUP BY country_code, month HAVING min(last_consulted_date) < '2023-07-01'""",
    )


@parametrize_data_dirs(*ALL_SIZES, *SHORT_HISTORIES, "awkward")
def test_forecast_is_no_worse_than_seasonal_naive_baseline_within_tolerance(
    spark, data_dir
):
    rows = queries.forecast_country_volume(spark, data_dir).collect()
    actuals = _get_monthly_actuals(data_dir)
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        row[:3] for row in actuals
    )
    assert all(np.isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    naive_error = sum(abs(actual - last_year) for *_, actual, last_year in actuals)
    max_error = max(1.25 * naive_error, 0.1 * sum(row.actual for row in rows))
    assert sum(abs(row.actual - row.forecast) for row in rows) <= max_error


@pytest.mark.parametrize("months", [2, 5, 18, 30, 70])
def test_constant_history_yields_constant_forecast_despite_outlier_dates(spark, months):
    constant_volume_df = spark.range(50 * months).selectExpr(
        "add_months(DATE '2023-06-15', -int(id div 50))"
    )
    outliers_df = spark.range(9).selectExpr("make_date(1960 + 5 * int(id), 3, 1)")
    history_df = (
        constant_volume_df.union(outliers_df)
        .toDF("last_consulted_date")
        .withColumn("country_code", F.lit("AU"))
    )
    assert (
        values(forecast_monthly_volume(history_df, date(2023, 7, 1)), "forecast")
        == [50.0] * 6
    )


def test_future_rows_do_not_leak_into_forecast(spark, typical_data):
    cutoff_date = date(2023, 7, 1)
    history_df = inputs.routable_rows(spark, typical_data)
    pre_cutoff_df = history_df.filter(F.col("last_consulted_date") < cutoff_date)
    full_forecast_df, pre_cutoff_forecast_df = (
        forecast_monthly_volume(df, cutoff_date).drop("actual")
        for df in (history_df, pre_cutoff_df)
    )
    assert sorted(full_forecast_df.collect()) == sorted(
        pre_cutoff_forecast_df.collect()
    )


def test_anomalous_files_are_flagged_against_per_sender_baselines(spark, tmp_path):
    rng = Random(3)

    def generate_feed_lines(mean_line_count, primary_country, missing_rate=0.03):
        return [HEADER] + [
            make_data_line(
                country=primary_country if rng.random() < 0.9 else "UK",
                **dict.fromkeys(
                    ["dob", "state", "dr_name"] * (rng.random() < missing_rate), ""
                ),
            )
            for _ in range(round(mean_line_count * rng.uniform(0.8, 1.2)))
        ]

    # Synthetic deliveries: two senders with different baselines, then four anomalous files.
    deliveries = [("north", generate_feed_lines(400, "CAN")) for _ in range(20)]
    deliveries += [("south", generate_feed_lines(100, "AU")) for _ in range(20)]
    deliveries += [
        ("north", generate_feed_lines(4, "CAN")),
        ("north", generate_feed_lines(400, "CAN", missing_rate=0.8)),
        ("south", generate_feed_lines(100, "CAN")),
        ("south", ["no|header|at|all"]),
    ]
    file_lines = [
        (file_id, line)
        for file_id, (_, lines) in enumerate(deliveries)
        for line in lines
    ]
    data_dir = write_tables(
        tmp_path,
        feed_files=[
            {
                "file_id": file_id,
                "file_name": f"{sender}/feed.txt",
                "load_date": RUN_DATE,
            }
            for file_id, (sender, _) in enumerate(deliveries)
        ],
        feed_lines=[
            {"line_id": line_id, "file_id": file_id, "line_text": line}
            for line_id, (file_id, line) in enumerate(file_lines)
        ],
    )
    flagged_df = queries.flag_unusual_files(spark, data_dir).filter("unusual")
    assert values(flagged_df, "file_id", "reasons") == [
        (40, "size"),
        (41, "missing_values"),
        (42, "country_mix"),
        (43, "no_readable_lines"),
    ]


@parametrize_data_dirs("large", "awkward")
def test_every_listed_file_is_scored_and_few_readable_files_are_flagged(
    spark, data_dir
):
    rows = queries.flag_unusual_files(spark, data_dir).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        run_reference_sql(data_dir, "SELECT file_id FROM feed_files")
    )
    assert np.mean([row.unusual for row in rows if row.data_lines]) < 0.1
