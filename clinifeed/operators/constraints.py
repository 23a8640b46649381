"""Unique key, not-null and column width constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.text import exceeds_width_sql
from clinifeed.schema import COLUMN_WIDTHS, CUSTOMER_ID_WIDTH


@dataclass(frozen=True)
class TableConstraints:
    """Constraints that a table's rows must satisfy."""

    table: str
    key: str
    mandatory: Sequence[str]
    widths: Mapping[str, int]

    def breaches(self) -> dict[tuple[str, str], str]:
        """Map each (column, rule) pair to a SQL predicate that matches violating rows."""
        null_checks = {(name, "not_null"): f"{name} IS NULL" for name in self.mandatory}
        width_checks = {
            (name, "width"): exceeds_width_sql(name, n)
            for name, n in self.widths.items()
        }
        return null_checks | width_checks

    def tally(self) -> Column:
        """Build an aggregate that returns a struct with the fields of ``ValidationCounts``."""
        checks = self.breaches()
        rule_conditions = (
            " OR ".join(
                condition
                for (_, rule), condition in checks.items()
                if rule == rule_type
            )
            for rule_type in ("not_null", "width")
        )
        counts_sql = ", ".join(
            f"count_if({condition})" for condition in rule_conditions
        )
        violated_rules_sql = ", ".join(
            f"if(any({condition}), '{name} {rule}', NULL)"
            for (name, rule), condition in checks.items()
        )
        return F.expr(
            f"struct(count(*), {counts_sql}, concat_ws(', ', {violated_rules_sql}))"
        )


class ValidationCounts(NamedTuple):
    """Counts of all rows and of rows failing not-null or width checks, plus the violated rules."""

    rows: int = 0
    null_rows: int = 0
    wide_rows: int = 0
    broken: str = ""


class ConstraintViolation(ValueError):
    """Raised to reject an entire batch when any of its rows violate the table's constraints."""

    def __init__(self, batch: str, counts: ValidationCounts):
        details = (
            f"{counts.null_rows} rows lack a value and {counts.wide_rows} are too wide"
        )
        super().__init__(f"batch {batch} breaks {counts.broken}: {details}")
        self.tally = counts


STAGING_CONSTRAINTS = TableConstraints(
    table="staging",
    key="id",
    mandatory=("id", "customer_name", "customer_id", "open_date"),
    widths={"customer_id": CUSTOMER_ID_WIDTH, **COLUMN_WIDTHS},
)
CURRENT_COUNTRY_CONSTRAINTS = TableConstraints(
    table="current_country",
    key="customer_id",
    mandatory=("customer_id",),
    widths={
        name: STAGING_CONSTRAINTS.widths[name]
        for name in ("customer_id", "customer_name", "country")
    },
)


def violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Count violations per column and rule. A key shared by n rows counts as n - 1 violations."""
    key = constraints.key
    counts = {(key, "unique"): F.count(key) - F.count_distinct(key)}
    for check, condition in constraints.breaches().items():
        counts[check] = F.count_if(F.expr(condition))
    checks = (
        F.struct(
            F.lit(constraints.table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for (name, rule), count in counts.items()
    )
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
