"""Scalability tests: skew handling, shuffles, predicate pushdown, partition and column pruning."""

import re
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinifeed import CurrentCountry, run
from clinifeed.catalog import get_expected_sql, get_named_jobs
from clinifeed.operators import batches
from clinifeed.operators.groups import filter_duplicate_groups
from clinifeed.operators.joins import skew_safe_join
from clinifeed.operators.latest import MergePolicy, rank_by_recency
from clinifeed.operators.numbering import add_row_number_by_id
from clinifeed.session import overridden
from clinifeed.sources import inputs
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    to_multiset,
    write_delivery,
    make_df,
    make_data_line,
    get_physical_plan,
    staged,
    make_staging_df,
    written_plans,
)

# Without these settings, Spark would coalesce the small test partitions and hide any skew.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


def get_max_partition_fraction(df, computed_column):
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(computed_column))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.mark.parametrize(
    "few_blocks", [0, 3, 10_000], ids=["joined", "too many", "broadcast"]
)
def test_blockwise_row_numbering_matches_window_row_number(spark, few_blocks):
    rng = Random(2)
    ids = {-(2**63), 2**63 - 1, *range(-20, 20)}
    ids |= {
        rng.randrange(-(2**bits), 2**bits) for bits in range(10, 63) for _ in range(10)
    }
    df = make_df(spark, [(n, rng.choice("aab")) for n in ids], "id bigint, part string")
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("part").orderBy("id"))
    )
    numbered_df = add_row_number_by_id(df, "n", "id", ["part"], few_blocks)
    assert to_multiset(numbered_df.collect()) == to_multiset(expected_df.collect())


def test_ranking_skewed_customer_balances_partitions_and_matches_window(spark):
    rng = Random(4)
    dates = [
        None,
        date.min,
        date.max,
        *[date(2023, 1, 1) + timedelta(n // 4) for n in range(6)],
    ]
    customer_ids = ["shared"] * 18 + ["busy", "other"]
    df = make_staging_df(
        spark,
        [
            staged(
                row_id,
                customer_id=rng.choice([*customer_ids, str(row_id)]),
                last_consulted_date=rng.choice(dates),
            )
            for row_id in range(-1_500, 1_500)
        ],
    )
    recency_window = Window.partitionBy("customer_id").orderBy(
        F.desc_nulls_last("last_consulted_date"), F.desc("id")
    )
    expected_df = df.withColumn("rank", F.row_number().over(recency_window))
    with overridden(spark, CLUSTER_LIKE_SETTINGS):
        ranked_df = rank_by_recency(df, large_account_rows=140, block_bits=6)
        assert to_multiset(ranked_df.collect()) == to_multiset(expected_df.collect())
        assert get_max_partition_fraction(ranked_df, "recency_rank") < 0.2


def test_skewed_group_aggregation_balances_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    with overridden(spark, CLUSTER_LIKE_SETTINGS):
        duplicates_df = filter_duplicate_groups(df, ["key"], "id")
        assert duplicates_df.groupBy("least_member", "group_size").count().first() == (
            1,
            18_000,
            18_000,
        )
        assert get_max_partition_fraction(duplicates_df, "group_size") < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_distributes_hot_keys_and_matches_plain_join(spark, how):
    key_expr = "CASE WHEN id % 10 = 0 THEN id WHEN id % 10 > 1 THEN id % 2 END AS key"
    skewed_df = spark.range(30_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 30_000, 20).selectExpr("id AS key", "-id AS found")
    with overridden(spark, CLUSTER_LIKE_SETTINGS):
        joined_df = skew_safe_join(skewed_df, lookup_df, "key", how, spread_by="id")
        assert to_multiset(joined_df.collect()) == to_multiset(
            skewed_df.join(lookup_df, "key", how).collect()
        )
        assert get_max_partition_fraction(joined_df, joined_df.columns[-1]) < 0.15


@pytest.mark.parametrize(
    "name", ["upsert_current_country", "upsert_newest_wins", "route_latest_only"]
)
def test_small_increment_merges_into_large_history_without_shuffle(
    spark, large_data, name
):
    job = get_named_jobs()[name]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "150k"}):
        with written_plans() as plans:
            result_df = job(spark, large_data)
    assert "LeftAnti" in plans[-1] and not re.search(
        r"\bExchange|Sort(Merge|Aggregate)", plans[-1]
    )
    assert_matches_sql(result_df, get_expected_sql(job), large_data)


@pytest.mark.parametrize("policy", MergePolicy)
def test_large_upsert_into_bucketed_table_shuffles_only_the_increment(
    spark, warehouse, policy
):
    current_country = CurrentCountry(warehouse)
    with overridden(spark, CLUSTER_LIKE_SETTINGS), written_plans() as plans:
        for start_id in (0, 50, 100):
            ids = range(start_id, start_id + 99)
            rows = [staged(n, customer_id=str(n), country=str(start_id)) for n in ids]
            current_country.upsert(make_staging_df(spark, rows), policy)
    assert "Bucketed: true" in plans[-1] and plans[-1].count("Exchange") == 1
    counts_by_country = dict(
        current_country.rows().groupBy("country").count().collect()
    )
    assert counts_by_country == {"0": 50, "50": 50, "100": 99}
    assert len(current_country.rows().inputFiles()) <= 16
    assert spark.sql("SHOW TABLES LIKE 'clinifeed*'").isEmpty()


def test_run_has_bounded_job_count_and_shuffles_only_for_upsert(
    spark, warehouse, tmp_path
):
    run(
        spark,
        write_delivery(tmp_path / "landing", "a.txt", make_data_line()),
        warehouse.root,
        RUN_DATE,
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "counted")
    with written_plans() as plans:
        run(
            spark,
            write_delivery(tmp_path / "landing", "b.txt", make_data_line()),
            warehouse.root,
            RUN_DATE,
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted")) <= 17
    assert sum("FileScan text" in plan for plan in plans) == 1
    assert sum(bool(re.search(r"\bExchange", plan)) for plan in plans) == 1
    assert not re.search("InMemoryTableScan", "".join(plans))


def test_daily_batches_of_large_feed_use_partition_pruning(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(batches, "COSTLY_SCAN_BYTES", 0)
    records_df = inputs.feed_records(spark, small_data)
    for load_date, batch_df in batches.daily_batches(records_df).items():
        assert re.search(
            rf"PartitionFilters: .*{load_date}", get_physical_plan(batch_df)
        )
        assert to_multiset(batch_df.collect()) == to_multiset(
            records_df.filter(F.col("load_date") == load_date).collect()
        )


@pytest.mark.parametrize(
    "name",
    [
        "maintain_current_country",
        "upsert_newest_wins",
        "route_latest_only",
        "screen_deliveries",
        "similar_customers",
        "link_customer_ids",
        "stream_country_alerts",
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(spark, awkward_data, name):
    job = get_named_jobs()[name]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(
            job(spark, awkward_data), get_expected_sql(job), awkward_data
        )


@pytest.mark.parametrize(
    ("name", "pushed", "not_read"),
    [
        ("preview_routing", "GreaterThan(id,", "dr_name:"),
        ("audit_current_country", "EqualTo(processed,true)", "dob:"),
        ("country_moves", "IsNotNull(last_consulted_date)", "customer_name:"),
        ("vaccination_intervals", "Not(EqualTo(vaccination_id,))", "country:"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data, name, pushed, not_read
):
    plan = get_physical_plan(get_named_jobs()[name](spark, small_data))
    assert pushed in plan
    assert not_read not in plan
