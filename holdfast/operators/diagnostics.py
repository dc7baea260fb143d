"""Training set diagnostics: target drift and relationships between features and the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrays import quoted, lookup_by_index
from holdfast.functions.numeric import zero_if_null
from holdfast.functions.time import period_start
from holdfast.operators.features import feature_cells
from holdfast.operators.moments import partial_moments
from holdfast.operators.ordering import exact_quantiles, rank_with_tolerance
from holdfast.scratch import materialize

DEFAULT_TOP_FEATURES = 12
SUSPICIOUS_CORRELATION = 0.99
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WHISKER_IQR_MULTIPLIER = 1.5
_TOLERANCE = 1e-9

# A KLL sketch of this size has a rank error of about 0.2% at 99% confidence.
_SKETCH_SIZE = 1600


def target_rate_by_month(labelled_pairs: DataFrame) -> DataFrame:
    """Compute the pair count, positive count and positive rate for each calendar month of ``t0``."""
    return (
        labelled_pairs.groupBy(period_start("t0", "monthly").alias("grid_month"))
        .agg(F.count("*").alias("pairs"), F.sum("y").alias("positives"))
        .withColumn("positive_rate", F.col("positives") / F.col("pairs"))
    )


def _class_moments(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute class sizes, class means and the overall standard deviation per feature, ignoring nulls."""
    return (
        partial_moments(training, features, F.col("y"))
        .groupBy("index")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(if(label = 1, n, 0)) AS n_lost"),
            F.expr(
                "try_divide(sum(total) FILTER (WHERE label = 1), sum(n) FILTER (WHERE label = 1)) AS mean_lost"
            ),
            F.expr(
                "try_divide(sum(total) FILTER (WHERE label = 0), sum(n) FILTER (WHERE label = 0)) AS mean_kept"
            ),
            F.expr("sqrt(try_divide(sum(squares), sum(n) - 1)) AS deviation"),
            F.expr("min(label) = max(label) AS has_one_class"),
        )
    )


def feature_separation(
    training: DataFrame, features: Sequence[str], limit: int = DEFAULT_TOP_FEATURES
) -> DataFrame:
    """Return the features with the largest absolute standardized mean difference between classes.

    With a single class the difference is undefined, so the first ``limit`` features are returned instead.
    """
    candidates = (
        _class_moments(training, features)
        .withColumn("feature", lookup_by_index(features))
        .withColumn(
            "separation", F.expr("try_divide(abs(mean_lost - mean_kept), deviation)")
        )
        .withColumn("merit", F.expr("if(has_one_class, -index, separation)"))
        .filter("merit IS NOT NULL")
    )
    ranked = rank_with_tolerance(
        candidates, ["has_one_class"], "merit", "feature", _TOLERANCE, "rank"
    )
    return ranked.filter(f"rank <= {limit}").select(
        "feature", "mean_lost", "mean_kept", "deviation", "separation"
    )


def target_correlation(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Pearson correlation with the label; values near 1 or -1 suggest target leakage."""
    # With a binary label this is the point-biserial correlation, derived from the class means and sizes.
    class_balance = F.expr(
        "sqrt(try_divide(double(n_lost) * (n - n_lost), double(n) * (n - 1)))"
    )
    correlation = F.expr("try_divide(mean_lost - mean_kept, deviation)") * class_balance
    feature_indices = training.sparkSession.range(
        len(features), numPartitions=1
    ).selectExpr("int(id) AS index")
    return (
        feature_indices.join(_class_moments(training, features), "index", "left")
        .select(
            lookup_by_index(features).alias("feature"),
            zero_if_null("n").alias("n"),
            correlation.alias("correlation"),
        )
        .withColumn(
            "suspicious",
            F.expr(f"(abs(correlation) > {SUSPICIOUS_CORRELATION}D) IS TRUE"),
        )
    )


def class_distributions(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics per feature and class. ``training`` should be materialized."""
    keys = ["index", "y"]
    feature_values = feature_cells(training, ["y"], features)
    quartiles = materialize(
        exact_quantiles(
            feature_values, keys, "value", QUARTILES, training.count() * len(features)
        )
    )

    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_whisker_length = _WHISKER_IQR_MULTIPLIER * (q3 - q1) + _TOLERANCE
    # Two rows per feature, so the broadcast does not grow with the data.
    return (
        feature_values.join(F.broadcast(quartiles), keys)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.least(F.min(F.when(value >= q1 - max_whisker_length, value)), q1).alias(
                "low_whisker"
            ),
            F.greatest(
                F.max(F.when(value <= q3 + max_whisker_length, value)), q3
            ).alias("high_whisker"),
        )
        .withColumn("feature", lookup_by_index(features))
        .select("feature", "y", "n", "low_whisker", *QUARTILES, "high_whisker")
    )


def class_quartiles_approx(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per feature and class, in one pass."""
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(double({quoted(name)}), {_SKETCH_SIZE})"
        for name in features
    )
    probabilities = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
        for name, p in probabilities.items()
    ]
    # Each task sketches all features of a class in one group, because Spark would sort its input first if
    # there were a group per feature. The partial sketches are then merged per feature.
    return (
        training.withColumn("task", F.spark_partition_id())
        .groupBy("task", "y")
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
        .selectExpr("y", "posexplode(sketches) AS (index, sketch)")
        .groupBy("index", "y")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {_SKETCH_SIZE}) AS sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .filter("n > 0")
        .select(lookup_by_index(features).alias("feature"), "y", "n", *quantiles)
    )
