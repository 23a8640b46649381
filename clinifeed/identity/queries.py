"""Named jobs for customer identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from clinifeed.identity import linking, matching, records, similar
from clinifeed.sources import inputs
from clinifeed.sources.warehouse import Warehouse


def find_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or mistyped accounts: ids with conflicting names, birth dates or open dates."""
    return records.find_conflicts(inputs.staging_rows(spark, data_dir))


def build_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per customer and write the result to ``customer_master``."""
    master_records = records.build_master_records(inputs.staging_rows(spark, data_dir))
    return Warehouse.fresh(spark).replace("customer_master", master_records)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id pairs with the same birth date and names at most one edit apart."""
    return similar.find_similar_pairs(inputs.staging_rows(spark, data_dir))


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids by person, linking transitively on name and birth date across name changes."""
    return linking.people(inputs.staging_rows(spark, data_dir))


def train_and_match_customers(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Train and store the record linkage model, then assign a ``person_id`` to each customer id."""
    warehouse = Warehouse.fresh(spark)
    profiles = matching.profiles(inputs.staging_rows(spark, data_dir))
    customers = warehouse.replace("customer_profiles", profiles)
    matching.train(warehouse, customers)
    links = matching.find_matches(
        customers, matching.load_model(warehouse.reopened()), threshold
    )
    return matching.people(customers, warehouse.replace("customer_matches", links))
