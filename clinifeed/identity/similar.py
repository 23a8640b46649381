"""Fuzzy matching of customer ids with the same birth date and names at most one edit apart.

Blocking on birth date alone would degenerate into a cross join on placeholder dates, so this uses
symmetric deletion. Two names are one edit apart only if deleting a character from one gives the
other, or deleting the same position from both gives the same string. Joining on these deletion
variants finds every match, with false positives only from hash collisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.identity.records import identities
from clinifeed.operators.groups import filter_duplicate_groups, compute_salt
from clinifeed.sources.workspace import materialize, new_folder


def find_similar_pairs(history: DataFrame) -> DataFrame:
    """Return each similar id pair once, with ``distance`` 0 for an exact name match, else 1.

    Distinct spellings are matched first and then joined back to their customer ids. The joins are
    salted to spread the pairs for a very common spelling across many tasks.
    """
    salted = identities(history).withColumn("salt", compute_salt("customer_id"))
    identities_df = materialize(salted, new_folder(history.sparkSession, "identities"))
    spellings = identities_df.groupBy("dob", "name").agg(
        F.collect_set("salt").alias("salts"), F.count("*").alias("holders")
    )
    exact_matches = spellings.filter("holders > 1").selectExpr(
        "dob",
        "name AS name_a",
        "salts AS salts_a",
        "name AS name_b",
        "salts AS salts_b",
    )
    pairs = exact_matches.unionByName(
        _find_single_edit_pairs(spellings.drop("holders"), "salts")
    )
    for side in "ab":
        side_df = _add_column_suffix(identities_df, side).withColumnRenamed(
            f"dob_{side}", "dob"
        )
        pairs = pairs.withColumn(f"salt_{side}", F.explode(f"salts_{side}"))
        pairs = pairs.join(side_df, ["dob", f"name_{side}", f"salt_{side}"])
    a, b = "customer_id_a", "customer_id_b"
    return (
        pairs.filter(F.col(a) != F.col(b))
        .groupBy(F.least(a, b).alias(a), F.greatest(a, b).alias(b))
        .agg(F.expr("min(int(name_a != name_b)) AS distance"))
    )


def find_similar_links(identities_df: DataFrame) -> DataFrame:
    """Return links ``a, b`` with the same connected components as the full set of similar pairs.

    Each ``customer_id, dob, name`` row is linked to the lowest id with that birth date and name.
    Only those ids are linked across spellings, so the output grows linearly with the input.
    """
    exact_matches = filter_duplicate_groups(
        identities_df, ["dob", "name"], "customer_id"
    )
    spellings = identities_df.groupBy("dob", "name").agg(
        F.min("customer_id").alias("holder")
    )
    fuzzy_matches = _find_single_edit_pairs(spellings, "holder").selectExpr(
        "holder_a AS a", "holder_b AS b"
    )
    return fuzzy_matches.union(exact_matches.select("least_member", "customer_id"))


def _find_single_edit_pairs(spellings: DataFrame, payload_col: str) -> DataFrame:
    """Find spellings one edit apart by joining on hashed deletions, then verifying the values.

    Position 0 leaves the name unchanged. The number of spellings per deletion is bounded by name
    length times alphabet size, regardless of data volume.
    """
    hashed = spellings.withColumn("hash", F.xxhash64("dob", "name"))
    deletions = hashed.withColumn(
        "at", F.expr("explode(sequence(0, length(name)))")
    ).selectExpr(
        "xxhash64(dob, left(name, at - 1) || substr(name, at + 1)) AS deletion",
        "at",
        "hash",
    )
    is_insertion = "at_a = 0 AND at_b > 0"
    is_substitution = "at_a = at_b AND hash_a < hash_b"
    join_condition = F.expr(
        f"deletion_a = deletion_b AND (({is_insertion}) OR ({is_substitution}))"
    )
    return (
        _add_column_suffix(deletions, "a")
        .join(_add_column_suffix(deletions, "b").hint("merge"), join_condition)
        .select("hash_a", "hash_b")
        .distinct()
        .join(_add_column_suffix(hashed, "a"), "hash_a")
        .join(_add_column_suffix(hashed, "b"), "hash_b")
        .filter("dob_a = dob_b AND levenshtein(name_a, name_b, 1) = 1")
        .selectExpr(
            "dob_a AS dob", "name_a", f"{payload_col}_a", "name_b", f"{payload_col}_b"
        )
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
