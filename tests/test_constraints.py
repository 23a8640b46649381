"""Tests that every staging write path rejects invalid batches atomically. Rows are synthetic."""

import pytest

from clinifeed import BatchConflict, ConstraintViolation, Staging, run_records
from clinifeed.plans.submissions import WRITE_PATHS
from tests.support import (
    RUN_DATE,
    record,
    make_feed_records_df,
    staged,
    make_staging_df,
    values,
)

CONSTRAINT_VIOLATIONS = {
    "customer_id not_null": {"customer_id": None},
    "open_date not_null": {"open_date": None},
    "state width": {"state": "SIXSIX"},
}


@pytest.mark.parametrize("path", WRITE_PATHS)
def test_invalid_row_fails_batch_without_consuming_batch_name_or_ids(
    spark, warehouse, path
):
    def submit_batch(**changes):
        batch_df = make_staging_df(spark, [staged(1), staged(2, **changes)]).coalesce(1)
        return WRITE_PATHS[path](
            warehouse, batch_df.withColumnRenamed("id", "record_id"), RUN_DATE
        )

    for constraint, changes in CONSTRAINT_VIOLATIONS.items():
        with pytest.raises(ConstraintViolation, match=constraint):
            submit_batch(**changes)
    assert warehouse.reopened().tables() == []
    assert submit_batch(state="FIVE5   ").rows == 2
    assert values(Staging(warehouse.reopened()).rows(), "id") == [1, 2]


def test_run_records_enforces_column_widths_and_rejects_retry_with_different_rows(
    spark, warehouse
):
    oversized_df = make_feed_records_df(spark, [record(state="x" * 4_000)])
    with pytest.raises(ConstraintViolation, match="state width"):
        run_records(oversized_df, warehouse.root, RUN_DATE)
    run_records(oversized_df, warehouse.root, RUN_DATE, enforce=False)
    with pytest.raises(BatchConflict):
        run_records(make_feed_records_df(spark, [record()]), warehouse.root, RUN_DATE)
