"""Check that sketches and samples stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clinifeed.sketches import queries
from clinifeed.sketches.membership import TABLE, CustomerBloomFilter
from clinifeed.sketches.sampling import sample_per_country
from clinifeed.sketches.summaries import find_frequent_values
from clinifeed.sources import inputs
from clinifeed.sources.files import Location
from tests.support import run_reference_sql, parametrize_data_dirs, values


@parametrize_data_dirs("large", "awkward")
def test_approx_distinct_customers_is_within_five_percent(spark, data_dir):
    expected_rows = run_reference_sql(
        data_dir,
        """SELECT country_code, year(load_date) AS load_year, count(*), count(DISTINCT customer_id)
        FROM ({{operators/routable_rows}}) GROUP BY country_code, ROLLUP (load_year)""",
    )
    rows = queries.approx_distinct_customers(spark, data_dir).collect()
    estimates = {tuple(row[:3]): row.customers_estimate for row in rows}
    assert len(rows) == len(expected_rows)
    for *key, exact_count in expected_rows:
        assert estimates[tuple(key)] >= 1
        assert abs(estimates[tuple(key)] - exact_count) <= max(0.05 * exact_count, 2)


@parametrize_data_dirs("large", "small", "awkward")
def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    rows = run_reference_sql(
        data_dir, "SELECT customer_id, customer_name, dob::VARCHAR FROM staging_rows"
    )
    columns = ("customer_id", "customer_name", "dob")
    exact_counts = Counter(
        cell for row in rows for cell in zip(columns, row) if cell[1] is not None
    )
    estimates = {
        (column, value): estimate
        for column, value, estimate in queries.approx_frequent_values(
            spark, data_dir
        ).collect()
    }
    assert {
        cell for cell, count in exact_counts.items() if count >= 0.002 * len(rows)
    } <= set(estimates)
    for cell, estimate in estimates.items():
        assert exact_counts[cell] >= 0.001 * len(rows)
        assert abs(estimate - exact_counts[cell]) <= 0.001 * len(rows)


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'in' WHEN id % 1001 = 1 THEN 'out' ELSE hex(id) END"
    df = spark.range(400_000, numPartitions=16).select(F.expr(value_expr).alias("name"))
    [frequent_row] = find_frequent_values(df, ["name"]).collect()
    assert frequent_row.frequent_value == "in"
    assert abs(frequent_row.rows_estimate - 800) <= 400


@parametrize_data_dirs("large", "awkward")
def test_approx_known_customers_has_no_false_negatives(spark, data_dir):
    expected_rows = run_reference_sql(
        data_dir,
        """SELECT customer_id, count(*),
            customer_id IN (SELECT customer_id FROM stored_current_country)
        FROM ({{operators/valid_records}}) GROUP BY customer_id""",
    )
    rows = queries.approx_known_customers(spark, data_dir).collect()
    maybe_known = {(row.customer_id, row.row_count): row.maybe_known for row in rows}
    assert len(rows) == len(expected_rows)
    assert all(
        maybe_known[customer, count]
        for customer, count, is_known in expected_rows
        if is_known
    )
    false_positive_flags = [
        maybe_known[customer, count]
        for customer, count, is_known in expected_rows
        if not is_known
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, warehouse):
    ids_df = spark.range(200_000).selectExpr("id", "lpad(id, 10, '0') AS customer_id")
    CustomerBloomFilter(warehouse).build(ids_df.filter("id < 100000"))
    positives_df = (
        CustomerBloomFilter(warehouse.reopened()).screen(ids_df).filter("maybe_known")
    )
    assert positives_df.filter("id < 100000").count() == 100_000
    assert positives_df.filter("id >= 100000").count() < 1_200
    assert Location(spark, warehouse.folders(TABLE)[0]).size() < 2 * 100_000


@parametrize_data_dirs("large", "awkward")
def test_stratified_sample_has_expected_size_and_distribution_per_country(
    spark, data_dir
):
    population = defaultdict(list)
    sample = defaultdict(list)
    for row in run_reference_sql(
        data_dir,
        """SELECT id, country_code, customer_id, last_consulted_date,
            count(*) OVER (PARTITION BY country_code)
        FROM ({{operators/routable_rows}}) ORDER BY id""",
    ):
        population[row[1]].append(row)
    for row in queries.sample_for_review(spark, data_dir).collect():
        sample[row.country_code].append(tuple(row))
    assert sample.keys() == population.keys()
    for code, rows in population.items():
        assert (
            len(sample[code])
            == len(set(sample[code]) & set(rows))
            == min(100, len(rows))
        )
        if len(rows) > 100:
            assert 25 <= len(set(sample[code]) & set(rows[: len(rows) // 2])) <= 75


def test_sample_depends_on_seed_but_not_partitioning(spark, typical_data):
    df = inputs.routable_rows(spark, typical_data)
    baseline_ids = values(sample_per_country(df, 10, seed=1), "id")
    assert (
        values(sample_per_country(df.repartition(7), 10, seed=1), "id") == baseline_ids
    )
    assert values(sample_per_country(df, 10, seed=2), "id") != baseline_ids
