"""Standardisation of feature vectors by their mean and population standard deviation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from flowsentry.functions.labels import DAY_SECTION, ON_BASELINE_DAY
from flowsentry.functions.sql import array, literal, over
from flowsentry.operators.frames import (
    collect_bounded,
    extend,
    create_local_df,
    aggregate_by,
)
from flowsentry.schema import FEATURES


def compute_feature_moments(
    flows: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute n_flows, centre (mean), deviation (stddev) and spread (stddev, or 1 if zero) per group and feature."""
    feature_values = flows.selectExpr(
        *group_cols, "posexplode(features) AS (place, value)"
    )
    moments = aggregate_by(
        feature_values,
        [*group_cols, "place"],
        n_flows="count(*)",
        centre="IF(min(value) = max(value), double(min(value)), avg(value))",
        deviation="IF(min(value) = max(value), 0D, stddev_pop(value))",
    )
    return extend(
        moments,
        feature=f"{literal(FEATURES)}[place]",
        spread="IF(deviation > 0, deviation, 1D)",
    )


@dataclass(frozen=True)
class Scaling:
    """The mean and scale of each feature, in feature order. ``n_flows`` is the training size, set only by ``fit``."""

    centres: tuple[float, ...]
    spreads: tuple[float, ...]
    n_flows: int | None = None

    @classmethod
    def fit(cls, flows: DataFrame) -> "Scaling":
        rows = collect_bounded(compute_feature_moments(flows))
        return replace(cls.from_rows(rows), n_flows=rows[0].n_flows if rows else 0)

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Scaling":
        """Build a scaling from rows of feature, centre and spread. Features without a row are left unscaled."""
        stats_by_feature = {row.feature: (row.centre, row.spread) for row in rows}
        return cls(*zip(*(stats_by_feature.get(name, (0.0, 1.0)) for name in FEATURES)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(FEATURES, range(1, len(FEATURES) + 1), self.centres, self.spreads)
        return create_local_df(
            spark,
            rows,
            "feature string, feature_no bigint, centre double, spread double",
        )

    def sql(self, features: Sequence[str] = FEATURES) -> str:
        """Build SQL that standardises the given features of the ``features`` column into an array of doubles."""
        indices = map(FEATURES.index, features)
        return array(
            f"(features[{i}] - {literal(self.centres[i])}) / {literal(self.spreads[i])}"
            for i in indices
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features - np.array(self.centres)) / np.array(self.spreads)


def compute_feature_drift(normal_flows: DataFrame) -> DataFrame:
    """Compute each feature's mean shift and standard deviation ratio per day section, relative to the baseline day."""
    with_section = extend(
        normal_flows, day_section=f"IF({ON_BASELINE_DAY}, NULL, {DAY_SECTION})"
    )
    baseline_exprs = {
        f"baseline_{name}": f"max(IF(day_section IS NULL, {name}, NULL)) {over(['feature'])}"
        for name in ("centre", "spread")
    }
    moments = extend(
        compute_feature_moments(with_section, ["day_section"]), **baseline_exprs
    )
    return moments.filter(
        "day_section IS NOT NULL AND baseline_spread IS NOT NULL"
    ).selectExpr(
        "day_section",
        "feature",
        "n_flows",
        "(centre - baseline_centre) / baseline_spread AS mean_shift",
        "deviation / baseline_spread AS spread_ratio",
    )
