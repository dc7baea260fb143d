"""Point-in-time features: rolling counts, sums and trends, tenure and as-of revenue."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrays import feature_array, lookup_by_index
from holdfast.functions.feature_names import (
    family_of,
    filter_by_families,
    origin_of,
    window_feature_name,
)
from holdfast.functions.numeric import finite_or_zero, signed_log1p
from holdfast.functions.time import DAY_MICROS
from holdfast.layouts import REVENUE_STATE
from holdfast.operators.asof import (
    FlowSpec,
    read_as_of,
    read_as_of_batched,
    read_lifetime_totals,
    read_as_of_single_date,
)
from holdfast.operators.moments import partial_moments
from holdfast.settings import Settings

_NO_EVENT_DEFAULTS = {
    "count": "0L",
    "trend_count": "1D",
    "sum": "0D",
    "trend_sum": "1D",
}


def with_revenue(
    pairs: DataFrame, events: DataFrame, calendar: Sequence[datetime]
) -> DataFrame:
    """Add the latest ``revenue`` before ``t0`` and ``known_since``. Both are null when unknown."""
    return read_as_of(pairs, events, calendar, state_type=REVENUE_STATE).selectExpr(
        *pairs.columns, "state.value AS revenue", "state.since AS known_since"
    )


def with_lifetime_totals(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    offset_days: int = 0,
    settings: Settings = Settings(),
) -> DataFrame:
    """Add ``count_<type>`` and ``sum_<type>`` over all events before ``t0`` minus the offset."""
    return read_lifetime_totals(
        pairs, events, calendar, sorted(settings.flow_types), offset_days
    )


def _build_window_flow_spec(settings: Settings) -> FlowSpec:
    bounds = {
        days * multiplier for days in settings.windows_days for multiplier in (0, 1, 2)
    }
    return FlowSpec(sorted(settings.flow_types), sorted(bounds))


def _window_measures_sql(
    flow_spec: FlowSpec, event_type: str, days: int
) -> dict[str, str]:
    """Build the SQL for each measure of a window. Trends compare it with the preceding window."""
    count = flow_spec.count(event_type, 0, days)
    previous_count = flow_spec.count(event_type, days, 2 * days)
    total = flow_spec.sum(event_type, 0, days)
    previous_total = flow_spec.sum(event_type, days, 2 * days)
    return {
        "count": f"bigint({count})",
        "trend_count": f"({count} + 1D) / ({previous_count} + 1D)",
        "sum": total,
        "trend_sum": f"try_divide({total} + 1D, {previous_total} + 1D)",
    }


def _build_rolling_multi_date(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    settings: Settings,
) -> tuple[DataFrame, list[str]]:
    """Return the pairs with their as-of aggregates and state, and the SQL for each rolling feature."""
    flow_spec = _build_window_flow_spec(settings)
    return read_as_of(pairs, events, calendar, flow_spec, REVENUE_STATE), [
        f"{expr} AS {window_feature_name(measure, event_type, days)}"
        for days in settings.windows_days
        for event_type in flow_spec.event_types
        for measure, expr in _window_measures_sql(flow_spec, event_type, days).items()
    ]


def _build_rolling_single_date(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    settings: Settings,
) -> tuple[DataFrame, list[str]]:
    """Single-date variant of :func:`_build_rolling_multi_date` that computes measures per event type before pivoting."""
    flow_spec = _build_window_flow_spec(settings)
    measure_exprs, default_exprs = [], []
    for days in settings.windows_days:
        for measure, expr in _window_measures_sql(
            flow_spec, flow_spec.event_types[0], days
        ).items():
            measure_exprs.append(f"{expr} AS {measure}_{days}")
            default_exprs.append(f"{_NO_EVENT_DEFAULTS[measure]} AS {measure}_{days}")

    as_of_df = read_as_of_single_date(
        pairs,
        events,
        calendar[0],
        flow_spec,
        f"struct({', '.join(measure_exprs)})",
        REVENUE_STATE,
    )
    event_type_exprs = [
        f"coalesce(figures[{type_id}L], struct({', '.join(default_exprs)})) AS _of_{event_type}"
        for type_id, event_type in enumerate(flow_spec.event_types, 1)
    ]
    return as_of_df.selectExpr(*pairs.columns, "state", *event_type_exprs), [
        f"_of_{event_type}.{measure}_{days} AS {window_feature_name(measure, event_type, days)}"
        for days in settings.windows_days
        for event_type in flow_spec.event_types
        for measure in _NO_EVENT_DEFAULTS
    ]


def with_features(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    settings: Settings = Settings(),
    batched: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add all features, in model order, to pairs with ``account_id``, ``t0`` and ``started_at`` columns.

    Used by both training and scoring. A pair's values are bit-identical regardless of which other
    dates are computed with it. ``started_at`` is replaced by ``tenure_days``, and unknown revenue
    defaults to 0.

    Args:
        batched: compute multiple dates in Python workers instead of window functions, with identical results.
            This is faster when most features are used, but Spark cannot prune unused feature columns.
        num_partitions: number of partitions in batched mode; derived from the input size by default.
    """
    if batched and len(calendar) > 1 and settings.flow_types:
        flow_spec = _build_window_flow_spec(settings)
        return read_as_of_batched(
            pairs,
            events,
            calendar,
            flow_spec,
            settings.windows_days,
            REVENUE_STATE,
            tasks=num_partitions,
        )
    build_rolling = (
        _build_rolling_single_date
        if len(calendar) == 1 and settings.flow_types
        else _build_rolling_multi_date
    )
    as_of_df, rolling_exprs = build_rolling(pairs, events, calendar, settings)
    return as_of_df.selectExpr(
        *[name for name in pairs.columns if name != "started_at"],
        *rolling_exprs,
        f"(unix_micros(t0) - unix_micros(started_at)) / {DAY_MICROS} AS tenure_days",
        "coalesce(state.value, 0D) AS mrr",
    )


def with_packed_features(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    settings: Settings = Settings(),
) -> DataFrame:
    """Add the :func:`with_features` values as one ``packed`` column, plus separate tenure and revenue columns."""
    flow_spec = _build_window_flow_spec(settings)
    return read_as_of_batched(
        pairs,
        events,
        calendar,
        flow_spec,
        settings.windows_days,
        REVENUE_STATE,
        packed=True,
    )


def window_features(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute rolling features, such as ``trend_sum_30d``, with one row per pair and ``event_type``."""
    flow_spec = _build_window_flow_spec(settings)

    def build_struct_sql(event_type: str) -> str:
        measure_exprs = [
            f"{expr} AS {measure}_{days}d"
            for days in settings.windows_days
            for measure, expr in _window_measures_sql(
                flow_spec, event_type, days
            ).items()
        ]
        return f"struct('{event_type}' AS event_type, {', '.join(measure_exprs)})"

    rows_sql = (
        f"array({', '.join(map(build_struct_sql, flow_spec.event_types))}) AS rows"
    )
    packed_df = read_as_of(pairs, events, calendar, flow_spec).selectExpr(
        *pairs.columns, rows_sql
    )
    return packed_df.select(*pairs.columns, F.inline_outer("rows"))


def feature_cells(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``keys`` and the feature's ``index`` and ``value``."""
    packed_df = df.select(*keys, feature_array(features).alias("packed"))
    # posexplode_outer avoids the optimizer's inferred non-empty filter, which would evaluate the array twice.
    explode = F.posexplode_outer if features else F.posexplode
    return packed_df.select(*keys, explode("packed").alias("index", "value"))


def features_by_family(
    df: DataFrame, features: Sequence[str], families: Collection[str] | None = None
) -> DataFrame:
    """Return the features of the selected families in long format, tagged with their origin and family."""
    selected_features = filter_by_families(features, families)
    return feature_cells(df, ["account_id"], selected_features).select(
        "account_id",
        lookup_by_index(selected_features).alias("feature"),
        lookup_by_index([origin_of(name) for name in selected_features]).alias(
            "origin"
        ),
        lookup_by_index([family_of(name) for name in selected_features]).alias(
            "family"
        ),
        F.col("value").alias("feature_value"),
    )


def prepare_features(
    scoring_df: DataFrame, training_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Impute, log-transform and standardise scoring features using training statistics only."""
    has_variance = F.sum("squares") > 0
    scaling_stats_df = (
        partial_moments(training_df, features, F.lit(0), compress=True)
        .groupBy("index")
        .agg(
            F.when(has_variance, F.min("centre"))
            .otherwise(F.min(signed_log1p("example")))
            .alias("centre"),
            F.when(has_variance, F.expr("sqrt(sum(squares) / sum(n))"))
            .otherwise(1.0)
            .alias("spread"),
        )
    )
    # The statistics have one row per feature, so the broadcast size is independent of data volume.
    return (
        feature_cells(scoring_df, ["account_id"], features)
        .withColumn("linear_input", finite_or_zero("value"))
        .withColumn("compressed", signed_log1p("linear_input"))
        .join(F.broadcast(scaling_stats_df), "index", "left")
        .select(
            "account_id",
            lookup_by_index(features).alias("feature"),
            "linear_input",
            "compressed",
            F.expr("try_divide(compressed - centre, spread) AS scaled"),
        )
    )
