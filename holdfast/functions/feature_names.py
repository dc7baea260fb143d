"""Feature naming conventions, and mappings from features to their origin (business reason) and family."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.layouts import EVENT_FAMILIES

MEASURES = ("count", "trend_count", "sum", "trend_sum")
STRUCTURAL_FEATURES = ("tenure_days", "mrr")
GENERAL = "GENERAL"
FINANCE_FAMILIES = ("FINANCE", GENERAL)

_WINDOW_FEATURE = r"(trend_)?(?:count|sum)_([a-z_]+)_[0-9]+d"
_FAMILY_OF_TYPE = {
    event_type: family
    for family, event_types in EVENT_FAMILIES.items()
    for event_type in event_types
}


def window_feature_name(measure: str, event_type: str, days: int) -> str:
    """Return the column name of a rolling-window feature, such as ``trend_sum_login_30d``."""
    return f"{measure}_{event_type}_{days}d"


def feature_names(flow_types: Sequence[str], windows_days: Sequence[int]) -> list[str]:
    """Return all feature names in model order: by window, event type and measure, then structural features."""
    window_features = [
        window_feature_name(measure, event_type, days)
        for days in windows_days
        for event_type in sorted(flow_types)
        for measure in MEASURES
    ]
    return [*window_features, *STRUCTURAL_FEATURES]


def event_type_of(feature: str) -> str | None:
    """Return the event type of a rolling-window feature, or None for any other feature."""
    match = re.fullmatch(_WINDOW_FEATURE, feature)
    return match[2] if match else None


def origin_of(feature: str) -> str:
    """Return a feature's origin, ignoring its window and measure. Trend features have a separate origin."""
    base_name = feature.partition("=")[0]
    match = re.fullmatch(_WINDOW_FEATURE, base_name)
    return match.expand(r"\1\2") if match else base_name


def origin_column(feature: Column | str) -> Column:
    """Compute the equivalent of :func:`origin_of` on a column of feature names."""
    return F.regexp_replace(
        F.substring_index(feature, "=", 1), rf"\A{_WINDOW_FEATURE}\z", "$1$2"
    )


def origins_of(features: Iterable[str]) -> list[str]:
    """Return the distinct origins of the given features, in ascending order."""
    return sorted({origin_of(feature) for feature in features})


def family_of(feature: str) -> str:
    """Return the family of a feature's event type, or GENERAL if it has no known event type."""
    return _FAMILY_OF_TYPE.get(event_type_of(feature), GENERAL)


def filter_by_families(
    features: Iterable[str], families: Collection[str] | None
) -> list[str]:
    """Return the features in the given families, or all features if ``families`` is None."""
    return [
        feature
        for feature in features
        if families is None or family_of(feature) in families
    ]
