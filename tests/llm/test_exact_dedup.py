import duckdb
import pytest

from clinifeed.catalog import get_expected_sql
from clinifeed.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from clinifeed.llm.queries import exact_dedup
from tests.llm.corpus import make_docs_df
from tests.support import to_multiset, parametrize_data_dirs, get_physical_plan, values


@parametrize_data_dirs("typical", "awkward", "empty")
def test_duplicate_groups_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_expected_sql(exact_dedup)).fetchall()
    assert to_multiset(exact_dedup(spark, data_dir).collect()) == to_multiset(expected)


@pytest.mark.parametrize("hash_bits", [128, 4], ids=["full hash", "colliding hash"])
def test_keeps_longest_text_then_lowest_id_regardless_of_hash_collisions(
    spark, hash_bits
):
    retained_rows = [
        (2, "a \t b"),
        (6, " "),
        (7, "twice"),
        *((n, f"text {n}") for n in range(10, 50)),
    ]
    duplicate_rows = [
        (1, "ab"),
        (3, "a\n\n\nb"),
        (None, "a   b"),
        (4, None),
        (5, ""),
        (7, "twice"),
    ]
    docs = make_docs_df(spark, retained_rows + duplicate_rows)
    deduped_df = drop_exact_duplicates(docs, hash_bits)
    assert (deduped_df.columns, values(deduped_df, "doc_id", "text")) == (
        docs.columns,
        retained_rows,
    )
    group_sizes = values(
        find_exact_duplicate_groups(docs, hash_bits).filter("kept"),
        "doc_id",
        "group_size",
    )
    assert group_sizes == [(2, 4), (6, 3), (7, 2), *((n, 1) for n in range(10, 50))]


def test_drops_duplicates_before_shuffle_without_python_udfs(spark):
    plan = get_physical_plan(
        drop_exact_duplicates(make_docs_df(spark, [(1, "a"), (2, "a")]))
    )
    assert "row_number(), 1, Partial" in plan and "Python" not in plan
