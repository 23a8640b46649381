"""Graph analysis of customer handovers between doctors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.text import has_text, strip
from clinifeed.history.timeline import get_daily_values
from clinifeed.operators.pagerank import pagerank
from clinifeed.sources.workspace import materialize, new_folder, scratch_folder


def count_handovers(history_df: DataFrame) -> DataFrame:
    """Count doctor changes between successive consultation days as ``source, target, weight``."""
    consultations_df = history_df.filter(has_text("dr_name")).withColumn(
        "doctor", strip("dr_name")
    )
    return (
        get_daily_values(consultations_df, "doctor")
        .filter(F.col("doctor") != F.col("previous"))
        .groupBy(F.col("previous").alias("source"), F.col("doctor").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def doctor_centrality(history_df: DataFrame) -> DataFrame:
    """Compute each doctor's incoming handover count and PageRank in the handover graph."""
    spark = history_df.sparkSession
    with scratch_folder(spark) as scratch_dir:
        edges_df = materialize(count_handovers(history_df), scratch_dir)
        incoming_df = (
            edges_df.groupBy("target").agg(F.sum("weight")).toDF("node", "received")
        )
        scores_df = pagerank(edges_df, scratch_dir).join(incoming_df, "node", "left")
        doctors_df = scores_df.select(
            F.col("node").alias("dr_name"),
            F.zeroifnull("received").alias("handovers_in"),
            "score",
        )
        return materialize(doctors_df, new_folder(spark, "doctor-centrality"))
