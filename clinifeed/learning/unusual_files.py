"""Detect anomalous feed files by comparing them with per-sender baselines.

File features are additive, so a sender's baseline is the sum over its files, and a file can be
subtracted from it for leave-one-out scoring. Senders with little history are scored mostly against
the global baseline, with a wider tolerance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.functions.text import is_missing
from clinifeed.operators.joins import skew_safe_join
from clinifeed.operators.routing import country_code
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.sources import archive
from clinifeed.sources.warehouse import Warehouse

SENDER_BASELINES_TABLE = "sender_habits"
TRAINING_FILES_TABLE = "sender_habit_files"

# Absolute z-score above which a file is flagged as anomalous.
ANOMALY_THRESHOLD = 4.0

# Amount of sender history at which the sender and global baselines have equal weight. Senders vary
# far more in country mix than in missing-value rate.
SIZE_PRIOR_FILES = 3.0
MISSING_PRIOR_LINES = 200.0
MIX_PRIOR_LINES = 20.0

# Expected drift between files, which keeps large files from being flagged for minor deviations.
SIZE_DRIFT = 0.25
MISSING_DRIFT = 0.01
MIX_DRIFT = 0.03

# Effective sample size of a line's ten fields, reduced because missing values are correlated.
TRIALS_PER_LINE = 3

_GLOBAL_BASELINE_KEY = "models.deliveries.overall"
_SUM_COLUMNS = ("files", "log_size", "log_size_squared", "data_lines", "missing_values")


def build_file_features(
    files: DataFrame, lines: DataFrame, countries: Countries
) -> DataFrame:
    """Compute each file's sender, size, missing-value count and line count per country.

    The ``files`` column is 1 if the file has readable data lines, else 0. The last element of
    ``mix`` counts lines with an unknown country.
    """
    missing_count = sum(is_missing(name).cast("int") for name in BUSINESS_COLUMNS)
    country_counts = (
        F.count_if(F.col("code").eqNullSafe(code)) for code in (*countries.codes, None)
    )
    log_size = F.log(F.count("*"))
    counts = (
        archive.text_records(lines)
        .withColumn("code", country_code(countries))
        .groupBy("file_id")
        .agg(
            F.lit(1).alias("files"),
            log_size.alias("log_size"),
            (log_size * log_size).alias("log_size_squared"),
            F.count("*").alias("data_lines"),
            F.sum(missing_count).alias("missing_values"),
            F.array(*country_counts).alias("mix"),
        )
    )
    files_with_sender = files.select("*", archive.sender())
    return files_with_sender.join(counts, "file_id", "left").fillna(
        0, list(_SUM_COLUMNS)
    )


def train(warehouse: Warehouse, features_df: DataFrame, countries: Countries) -> None:
    """Fit and store the per-sender and global baselines.

    A single outlier would distort the baselines and make its sender's other files look anomalous,
    so they are refitted without the files flagged in the first pass.
    """
    with warehouse.transaction():
        _fit_baselines(warehouse, features_df, countries)
        outliers = score(warehouse, features_df).filter("unusual")
        _fit_baselines(
            warehouse, features_df.join(outliers, "file_id", "left_anti"), countries
        )


def _fit_baselines(
    warehouse: Warehouse, features_df: DataFrame, countries: Countries
) -> None:
    mix_sql = ", ".join(
        f"coalesce(sum(mix[{n}]), 0)" for n in range(len(countries.codes) + 1)
    )
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS]
    sums.append(F.expr(f"array({mix_sql}) AS mix"))
    training_files = warehouse.replace(TRAINING_FILES_TABLE, features_df)
    baselines = warehouse.replace(
        SENDER_BASELINES_TABLE, training_files.groupBy("sender").agg(*sums)
    )
    warehouse.record(_GLOBAL_BASELINE_KEY, baselines.agg(*sums).first().asDict())


def score(
    warehouse: Warehouse, features_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute z-scores against the stored baselines and flag ``unusual`` files with ``reasons``."""
    line_count = F.nullif("data_lines", F.lit(0))
    baseline_lines = F.col("others.data_lines")
    missing_rate = F.col("missing_values") / line_count / len(BUSINESS_COLUMNS)
    missing_variance = (
        1 / line_count + 1 / (baseline_lines + MISSING_PRIOR_LINES)
    ) / TRIALS_PER_LINE
    mix_variance = 1 / line_count + 1 / (baseline_lines + MIX_PRIOR_LINES)

    def score_country_share(count: Column, expected: Column) -> Column:
        return F.abs(
            _proportion_z_score(count / line_count, expected, mix_variance, MIX_DRIFT)
        )

    size_score = (F.log(line_count) - F.col("usual_size")) / F.col("size_spread")
    missing_score = _proportion_z_score(
        missing_rate, F.col("usual_missing"), missing_variance, MISSING_DRIFT
    )
    scored = _add_baselines(warehouse, features_df).select(
        "file_id",
        "file_name",
        "sender",
        "load_date",
        "data_lines",
        F.exp("usual_size").alias("usual_lines"),
        missing_rate.alias("missing_share"),
        F.col("usual_missing").alias("usual_missing_share"),
        size_score.alias("size_score"),
        missing_score.alias("missing_score"),
        F.array_max(F.zip_with("mix", "usual_mix", score_country_share)).alias(
            "country_mix_score"
        ),
    )
    reasons = F.concat_ws(
        ",",
        F.when(F.col("data_lines") == 0, "no_readable_lines"),
        F.when(F.abs("size_score") > threshold, "size"),
        F.when(F.abs("missing_score") > threshold, "missing_values"),
        F.when(F.col("country_mix_score") > threshold, "country_mix"),
    )
    return scored.withColumns(
        {"unusual": reasons != "", "reasons": F.nullif(reasons, F.lit(""))}
    )


def _add_baselines(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Add each file's expected values, estimated from its sender's other files."""
    global_baseline = warehouse.progress(_GLOBAL_BASELINE_KEY)

    def smoothed_mean(
        sender_sum: Column, global_sum: Column | float, count_col: str, weight: float
    ) -> Column:
        """Return the sender's mean per file or line, shrunk towards the global mean."""
        prior_sum = weight * global_sum / max(global_baseline[count_col], 1)
        return (sender_sum + prior_sum) / (F.col("others")[count_col] + weight)

    mean_log_size, mean_squared_log_size, mean_missing = (
        smoothed_mean(F.col("others")[name], global_baseline[name], count_col, weight)
        for name, count_col, weight in [
            ("log_size", "files", SIZE_PRIOR_FILES),
            ("log_size_squared", "files", SIZE_PRIOR_FILES),
            ("missing_values", "data_lines", MISSING_PRIOR_LINES),
        ]
    )
    expected_mix = F.zip_with(
        "others.mix",
        F.lit(global_baseline["mix"]),
        lambda sender_sum, global_sum: smoothed_mean(
            sender_sum, global_sum, "data_lines", MIX_PRIOR_LINES
        ),
    )
    return _add_leave_one_out_sums(warehouse, features_df).withColumns(
        {
            "usual_size": mean_log_size,
            "size_spread": F.sqrt(
                mean_squared_log_size - mean_log_size**2 + SIZE_DRIFT**2
            ),
            "usual_missing": mean_missing / len(BUSINESS_COLUMNS),
            "usual_mix": expected_mix,
        }
    )


def _add_leave_one_out_sums(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Add the sender's baseline sums, subtracting the file itself if it was in the training set."""
    training_files = warehouse.read(TRAINING_FILES_TABLE).selectExpr(
        "file_id", "true AS learned"
    )
    baselines = warehouse.read(SENDER_BASELINES_TABLE).select(
        "sender", F.struct(*_SUM_COLUMNS, "mix").alias("habits")
    )
    with_training_flag = features_df.join(training_files, "file_id", "left")
    sums = (
        f"coalesce(habits.{name}, 0) - if(learned, {name}, 0) AS {name}"
        for name in _SUM_COLUMNS
    )
    mix_sql = "transform(mix, (own, n) -> coalesce(habits.mix[n], 0) - if(learned, own, 0)) AS mix"
    files = skew_safe_join(
        with_training_flag, baselines, "sender", "left", spread_by="file_id"
    )
    return files.withColumn("others", F.expr(f"struct({', '.join(sums)}, {mix_sql})"))


def _proportion_z_score(
    observed: Column, expected: Column, variance: Column, drift: float
) -> Column:
    """Return a proportion's z-score after a variance-stabilising arcsine square root transform."""
    angles = [
        F.asin(F.sqrt(F.when(value > 1, 1.0).otherwise(value)))
        for value in (observed, expected)
    ]
    return (angles[0] - angles[1]) / F.sqrt(variance / 4 + drift**2)
