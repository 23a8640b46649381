"""Resolve customer IDs to people using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.identity.records import identities
from clinifeed.operators.components import components
from clinifeed.operators.groups import filter_duplicate_groups
from clinifeed.sources.workspace import materialize, new_folder, scratch_folder


def people(history_df: DataFrame) -> DataFrame:
    """Map each customer ID to the lowest ID transitively linked by name and birth date.

    IDs that share a name and birth date are linked to the group's lowest ID rather than
    pairwise, so the number of edges never exceeds the number of identities.
    """
    duplicates_df = filter_duplicate_groups(
        identities(history_df), ["name", "dob"], "customer_id"
    )
    edges_df = duplicates_df.select(
        F.col("least_member").alias("a"), F.col("customer_id").alias("b")
    )
    return assign_person_ids(history_df.select("customer_id").distinct(), edges_df)


def assign_person_ids(customers_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each connected component's lowest ID as ``person_id`` and its size as ``id_count``.

    ``edges_df`` holds linked customer IDs in columns ``a`` and ``b``.
    """
    spark = customers_df.sparkSession
    with scratch_folder(spark) as scratch_dir:
        members_df = filter_duplicate_groups(
            components(edges_df, scratch_dir), ["component"], "node"
        )
        mapping_df = members_df.select(
            F.col("node").alias("customer_id"), "least_member", "group_size"
        )
        linked_df = materialize(mapping_df, new_folder(spark, "people"))
    return customers_df.join(linked_df, "customer_id", "left").select(
        *customers_df.columns,
        F.coalesce("least_member", "customer_id").alias("person_id"),
        F.coalesce("group_size", F.lit(1)).alias("id_count"),
    )
