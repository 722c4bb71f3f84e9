"""Calibrate and evaluate anomaly thresholds. Each detector's scores are in the ``<detector>_score`` column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.decisions import is_below_threshold
from flowsentry.functions.labels import is_attack, is_normal
from flowsentry.functions.sql import array, literal, struct
from flowsentry.operators.frames import collect_bounded, create_local_df, aggregate_by
from flowsentry.operators.quantiles import exact_quantiles
from flowsentry.schema import BUDGETS, DEFAULT_BUDGET

ALL_ATTACKS = "ALL ATTACKS"
DETECTORS = ("forest", "lof")

_THRESHOLD_KEY_SCHEMA = "detector string, budget_pct double"


@dataclass(frozen=True)
class Cuts:
    """Anomaly thresholds by detector and false-alarm budget in percent. Scores below a threshold are anomalous."""

    scores: Mapping[tuple[str, float], float | None]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Cuts":
        return cls(
            {
                (row.detector, row.budget_pct): row.cut_score
                for row in collect_bounded(df)
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(*key, score) for key, score in self.scores.items()]
        return create_local_df(
            spark, rows, f"{_THRESHOLD_KEY_SCHEMA}, cut_score double"
        )

    def forest(self, budget_pct: float = DEFAULT_BUDGET) -> float | None:
        """Return the deployed forest detector's threshold for the given budget."""
        if ("forest", budget_pct) not in self.scores:
            raise ValueError(f"No forest cut is stored for a budget of {budget_pct}%.")
        return self.scores["forest", budget_pct]

    def only(self, detector: str) -> "Cuts":
        return Cuts(
            {key: score for key, score in self.scores.items() if key[0] == detector}
        )


def unpivot_detector_scores(scored: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Unpivot the score columns into (detector, value) rows, dropping nulls."""
    entries = array(
        struct(detector=literal(name), value=f"{name}_score") for name in detectors
    )
    return scored.selectExpr(f"inline({entries})").filter("value IS NOT NULL")


def calibrate_thresholds(
    scores: DataFrame, detectors: Sequence[str], budgets: Sequence[float] = BUDGETS
) -> DataFrame:
    """Compute thresholds as exact quantiles of the scores of normal traffic.

    ``scores`` is the output of ``unpivot_detector_scores`` and is scanned twice.
    Columns: detector, budget_pct, n_scores and cut_score (null if the detector has no scores).
    """
    budget_rows = [
        (detector, budget, index)
        for detector in detectors
        for index, budget in enumerate(budgets)
    ]
    quantiles = exact_quantiles(
        scores, ["detector"], [budget / 100 for budget in budgets]
    )
    return (
        create_local_df(
            scores.sparkSession, budget_rows, f"{_THRESHOLD_KEY_SCHEMA}, place int"
        )
        .join(quantiles, "detector", "left")
        .selectExpr(
            "detector",
            "budget_pct",
            "coalesce(n_values, 0) AS n_scores",
            "quantiles[place] AS cut_score",
        )
    )


def count_flagged(
    scored: DataFrame, thresholds: Cuts, keys: Sequence[str]
) -> DataFrame:
    """Compute n_scored and n_flagged per group and threshold in a single aggregation, including zero counts."""
    count_structs = array(
        struct(
            detector=literal(detector),
            budget_pct=literal(budget),
            cut_score=f"double({literal(threshold)})",
            n_scored=f"count({detector}_score)",
            n_flagged=f"count_if({is_below_threshold(threshold, f'{detector}_score')})",
        )
        for (detector, budget), threshold in thresholds.scores.items()
    )
    return aggregate_by(scored, keys, tallies=count_structs).selectExpr(
        *keys, "inline(tallies)"
    )


def compute_recall_by_attack(
    scored: DataFrame, thresholds: Cuts, label: str
) -> DataFrame:
    """Compute recall at each threshold, per attack type and for all attacks combined."""
    attacks = scored.filter(is_attack(label)).selectExpr(
        f"explode(array({label}, {literal(ALL_ATTACKS)})) AS {label}",
        f"* EXCEPT ({label})",
    )
    counts = count_flagged(attacks, thresholds, [label]).filter("n_scored > 0")
    return counts.selectExpr(
        "detector",
        "budget_pct",
        label,
        "cut_score",
        "n_scored AS n_flows",
        "n_flagged",
        "n_flagged / n_scored AS recall",
    )


def false_alarms(
    scored: DataFrame, thresholds: Cuts, label: str, by: str = "source_file"
) -> DataFrame:
    """Compute the false-alarm rate on normal traffic at each threshold, grouped by the ``by`` column."""
    counts = count_flagged(scored.filter(is_normal(label)), thresholds, [by]).filter(
        "n_scored > 0"
    )
    return counts.selectExpr(
        "detector",
        "budget_pct",
        by,
        "n_scored AS n_normal",
        "n_flagged",
        "n_flagged / n_scored AS false_alarm_rate",
    )


def pivot_by_budget(scored: DataFrame, thresholds: Cuts, label: str) -> DataFrame:
    """Compute each detector's recall by attack and false-alarm rate by file, with one column per budget.

    A single aggregation covers both detectors and both metrics. Budgets with no stored threshold yield null.
    """

    def build_rate_expr(detector: str, budget: float) -> str:
        threshold = thresholds.scores.get((detector, budget))
        score = f"{detector}_score"
        return (
            "double(NULL)"
            if threshold is None
            else f"try_divide(count_if({is_below_threshold(threshold, score)}), count({score}))"
        )

    def build_group_key(metric: str, name: str) -> str:
        return struct(metric=literal(metric), group_name=name)

    normal_groups = array([build_group_key("false_alarm_rate", "source_file")])
    attack_groups = array(
        [
            build_group_key("recall", label),
            build_group_key("recall", literal(ALL_ATTACKS)),
        ]
    )
    detector_structs = array(
        struct(
            detector=literal(detector),
            n_flows=f"count({detector}_score)",
            **{
                f"budget_{budget:g}".replace(".", "_"): build_rate_expr(
                    detector, budget
                )
                for budget in BUDGETS
            },
        )
        for detector in DETECTORS
    )
    exploded = scored.selectExpr(
        "*", f"inline(IF({is_normal(label)}, {normal_groups}, {attack_groups}))"
    )
    keys = ["metric", "group_name"]
    pivoted = aggregate_by(exploded, keys, rows=detector_structs).selectExpr(
        *keys, "inline(rows)"
    )
    return pivoted.filter("n_flows > 0").selectExpr("detector", "* EXCEPT (detector)")
