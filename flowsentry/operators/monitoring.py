"""Model performance metrics against analyst labels, and drift monitoring for the anomaly detector.

``reviewed_df`` is the output of ``score_log.join_reviewed_flows``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.decisions import is_below_threshold
from flowsentry.functions.labels import (
    DAY_SECTION,
    to_multiclass_label,
    to_display_label,
    is_attack,
    is_normal,
)
from flowsentry.functions.sql import array, is_in, literal, over, struct
from flowsentry.operators import curves, metrics
from flowsentry.operators.detection import Cuts, false_alarms
from flowsentry.operators.frames import (
    broadcast_if_small,
    extend,
    materialise,
    create_local_df,
    aggregate_by,
)
from flowsentry.operators.quantiles import approximate_quantiles, values_at_ranks
from flowsentry.schema import BUDGETS, CLASSES

# Release acceptance criteria.
MAX_FALSE_ALARM_RATE = 0.002
MIN_MACRO_F1 = 0.94
MIN_RARE_RECALL = 0.4
STRUCTURALLY_RARE = ("Heartbleed", "Infiltration", "DoS slowloris")

_GRID_STEPS = 100
# Beyond this many bandwidths a Gaussian kernel underflows to zero in double precision.
_KERNEL_RADIUS = 39


def scorecard(reviewed_df: DataFrame) -> DataFrame:
    """Compute support, recall, precision and average precision per class. Requires ``class_probs``."""
    predictions_df = materialise(
        with_classes(reviewed_df).select("true_class", "predicted_class", "class_probs")
    )
    metrics_df = metrics.compute_class_metrics(
        metrics.confusion(predictions_df, []), []
    )
    ap_df = curves.average_precision(
        curves.one_against_rest(predictions_df, []), ["class_name"]
    ).drop("support")
    classes_df = create_local_df(
        reviewed_df.sparkSession, [(name,) for name in CLASSES], "class_name string"
    )
    joined_df = classes_df.join(metrics_df, "class_name", "left").join(
        ap_df, "class_name", "left"
    )
    return joined_df.selectExpr(
        f"{to_display_label('class_name')} AS class_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("support", "recall", "precision", "average_precision")
        ),
    )


def compute_binary_accuracy(
    predictions_df: DataFrame, labels_df: DataFrame, file_col: str
) -> DataFrame:
    """Compute the attack-versus-normal accuracy of assigned_class against true_label for each file.

    Both inputs must be unique on ``file_col`` and row_no. n_stray counts labels with no matching prediction.
    """
    counts_df = aggregate_by(
        predictions_df.join(labels_df, [file_col, "row_no"], "full"),
        [file_col],
        n_flows="count(assigned_class)",
        n_labelled="count_if(assigned_class IS NOT NULL AND true_label IS NOT NULL)",
        n_hits=f"count_if({is_normal('assigned_class')} = {is_normal('true_label')})",
        n_stray="count_if(assigned_class IS NULL)",
    )
    return counts_df.filter("n_flows > 0").selectExpr(
        file_col,
        "n_flows",
        "n_labelled",
        "n_hits",
        "try_divide(n_hits, n_labelled) AS hit_rate",
        "n_stray",
    )


def evaluate_release_gates(
    reviewed_df: DataFrame, threshold: float | None
) -> DataFrame:
    """Return the flow count, measured value and pass/fail result for each release gate."""
    keys = ["true_label", "assigned_class", "anomalous"]
    counts_df = materialise(
        aggregate_by(
            extend(reviewed_df, anomalous=is_below_threshold(threshold)),
            keys,
            n_rows="count(*)",
        )
    )

    def build_rate_expr(gate: str, row_filter: str, condition: str) -> str:
        total = f"sum(n_rows) FILTER (WHERE {row_filter})"
        rate = f"sum(IF({condition}, n_rows, 0)) FILTER (WHERE {row_filter}) / {total}"
        return struct(gate=literal(gate), n_flows=total, measured=rate)

    rate_exprs = [
        build_rate_expr(
            "false_alarm_rate", is_normal("true_label"), is_attack("assigned_class")
        )
    ]
    rate_exprs += [
        build_rate_expr(label, f"true_label = {literal(label)}", "anomalous")
        for label in STRUCTURALLY_RARE
    ]
    macro_f1_df = metrics.macro_f1(with_classes(counts_df), []).selectExpr(
        "'macro_f1'", "n_scored", "macro_f1"
    )
    passed = f"""
        CASE gate WHEN 'false_alarm_rate' THEN measured <= {literal(MAX_FALSE_ALARM_RATE)}
                  WHEN 'macro_f1' THEN measured >= {literal(MIN_MACRO_F1)}
                  ELSE measured > {literal(MIN_RARE_RECALL)} END"""
    gates_df = (
        aggregate_by(counts_df, [], gates=array(rate_exprs))
        .selectExpr("inline(gates)")
        .union(macro_f1_df)
    )
    return gates_df.selectExpr(
        "gate",
        "coalesce(n_flows, 0) AS n_flows",
        "measured",
        f"({passed}) IS TRUE AS passed",
    )


def compute_drift_by_section(
    reviewed_df: DataFrame, thresholds: Cuts, day_sections_df: DataFrame
) -> DataFrame:
    """Compare the forest's false alarm rate with each budget per day section, and flag the worst section."""
    rates_df = false_alarms(
        extend(reviewed_df, day_section=DAY_SECTION),
        thresholds.only("forest"),
        "true_label",
        "day_section",
    )
    rank_window = over(
        ["budget_pct"],
        ["false_alarm_rate DESC", "sort_order NULLS LAST", "day_section"],
    )
    return rates_df.join(day_sections_df, "day_section", "left").selectExpr(
        "budget_pct",
        "day_section",
        "coalesce(display_name, day_section) AS display_name",
        "sort_order",
        "n_normal",
        "n_flagged",
        "false_alarm_rate",
        "try_divide(false_alarm_rate, budget_pct / 100) AS times_budget",
        f"row_number() {rank_window} = 1 AS is_worst",
    )


def backtest_daily_threshold(
    reviewed_df: DataFrame, stored_threshold: float | None
) -> DataFrame:
    """Compare daily alerts under the stored threshold and a 1% threshold from the previous date's normal flows."""
    scores_df = materialise(
        reviewed_df.filter("flow_time IS NOT NULL").selectExpr(
            "date(flow_time) AS flow_date",
            f"{is_normal('true_label')} AS normal",
            "forest_score AS value",
        )
    )
    thresholds_df = values_at_ranks(
        scores_df.filter("normal"), ["flow_date"], ["(n_values - 1) DIV 100"]
    )
    rolling_df = materialise(
        thresholds_df.selectExpr(
            "flow_date", "lag(value) OVER (ORDER BY flow_date) AS rolling_cut"
        )
    )
    below_stored_threshold = is_below_threshold(stored_threshold, "value")
    return aggregate_by(
        scores_df.join(broadcast_if_small(rolling_df), "flow_date"),
        ["flow_date"],
        n_normal="count_if(normal)",
        n_attack="count_if(NOT normal)",
        rolling_cut="max(rolling_cut)",
        false_alarms_stored=f"count_if(normal AND {below_stored_threshold})",
        caught_stored=f"count_if(NOT normal AND {below_stored_threshold})",
        false_alarms_rolling="sum(int(normal) * int(value < rolling_cut))",
        caught_rolling="sum(int(NOT normal) * int(value < rolling_cut))",
    )


def estimate_section_thresholds(
    normal_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the forest threshold per day section and budget from flows assumed to be normal."""
    scores_df = normal_df.selectExpr(
        f"{DAY_SECTION} AS day_section", "forest_score AS value"
    )
    quantiles_df = approximate_quantiles(
        scores_df, ["day_section"], [budget / 100 for budget in BUDGETS], rank_error
    )
    return quantiles_df.selectExpr(
        "*", "posexplode(quantiles) AS (place, cut_estimate)"
    ).selectExpr(
        "day_section",
        f"{literal(BUDGETS)}[place] AS budget_pct",
        "n_values AS n_flows",
        "cut_estimate",
    )


def estimate_score_density(reviewed_df: DataFrame, min_flows: int = 5) -> DataFrame:
    """Estimate the Gaussian kernel density of forest_score per true_label over [-1, 0], using Scott's rule."""
    scores_df = materialise(reviewed_df.select("true_label", "forest_score"))
    label_stats_df = aggregate_by(
        scores_df,
        ["true_label"],
        n_flows="count(*)",
        bandwidth="stddev_samp(forest_score) * pow(count(*), -0.2D)",
        varies="min(forest_score) < max(forest_score)",
    )
    label_stats_df = materialise(
        label_stats_df.filter(f"varies AND n_flows >= {min_flows}")
    )
    grid_score = f"((grid_no - {_GRID_STEPS}) / {_GRID_STEPS})"
    first, last = (
        f"int(least(greatest({round_fn}((forest_score + 1 {sign} {_KERNEL_RADIUS} * bandwidth) * {_GRID_STEPS}), 0), "
        f"{_GRID_STEPS}))"
        for round_fn, sign in (("floor", "-"), ("ceil", "+"))
    )
    exploded_df = extend(
        scores_df.join(broadcast_if_small(label_stats_df), "true_label"),
        grid_no=f"explode(sequence({first}, {last}))",
    )
    grid_keys = ["true_label", "grid_no"]
    kernel_sums_df = aggregate_by(
        extend(exploded_df, z=f"({grid_score} - forest_score) / bandwidth"),
        grid_keys,
        mass="sum(exp(-0.5D * z * z))",
    )
    grid_df = extend(label_stats_df, grid_no=f"explode(sequence(0, {_GRID_STEPS}))")
    return grid_df.join(kernel_sums_df, grid_keys, "left").selectExpr(
        *grid_keys,
        f"{grid_score} AS grid_score",
        "n_flows",
        "bandwidth",
        "round(coalesce(mass, 0) / (n_flows * bandwidth * sqrt(2 * pi())), 12) AS density",
    )


def with_classes(
    reviewed_df: DataFrame,
    label_col: str = "true_label",
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Add true_class and predicted_class, keeping rows whose true class is one of the model's ``classes``."""
    classified_df = extend(
        reviewed_df,
        true_class=to_multiclass_label(label_col),
        predicted_class="assigned_class",
    )
    return classified_df.filter(is_in("true_class", classes))
