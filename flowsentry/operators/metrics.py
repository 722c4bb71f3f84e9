"""Classification metrics computed from confusion matrix counts.

``keys`` are the grouping columns that identify an evaluation, such as the run and the fold.
Only the first aggregation reads one row per flow; later steps operate on the counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.decisions import (
    IS_PREDICTED_ATTACK,
    class_at,
    thresholded_argmax,
    argmax,
)
from flowsentry.functions.labels import is_attack, is_normal
from flowsentry.functions.sql import array, literal, over, safe_divide, struct
from flowsentry.operators.frames import extend, aggregate_by
from flowsentry.operators.ranking import top_n_per_group
from flowsentry.schema import CLASSES, GUARDED_CLASS, RARE_LABELS

CANDIDATE_THRESHOLDS = (0.0, 0.5, 0.9, 0.99, 0.999, 0.9999)
# Mean F1 of the classes that appear as a true or predicted label, over the output of ``compute_class_metrics``.
MACRO_F1 = "avg(f1) FILTER (WHERE support + n_predicted > 0)"

_CONFUSION_KEYS = ("true_class", "predicted_class")
_METRIC_COLUMNS = ("precision", "recall", "f1")


def confusion(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a sparse confusion matrix: n_rows per true_class and predicted_class."""
    return aggregate_by(predictions, [*keys, *_CONFUSION_KEYS], n_rows="count(*)")


def argmax_confusion(
    scored: DataFrame, keys: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return the confusion matrix for predicting the most probable class in ``class_probs``."""
    prediction_expr = f"{class_at(argmax(), classes)} AS predicted_class"
    return confusion(scored.selectExpr(*keys, "true_class", prediction_expr), keys)


def rule_confusion(
    scored: DataFrame, keys: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return a confusion matrix per decision_rule, with n_changed counting predictions that differ from argmax."""
    rules = {
        "argmax": class_at(argmax(), classes),
        "guarded": class_at(thresholded_argmax(classes), classes),
    }
    counts = aggregate_by(
        extend(scored, **rules), [*keys, "true_class", *rules], n="count(*)"
    )
    rule_predictions = array(
        struct(decision_rule=literal(rule), predicted_class=rule) for rule in rules
    )
    return aggregate_by(
        counts.selectExpr("*", f"inline({rule_predictions})"),
        [*keys, "decision_rule", *_CONFUSION_KEYS],
        n_rows="sum(n)",
        n_changed="sum(IF(predicted_class = argmax, 0, n))",
    )


def compute_class_metrics(
    confusion_counts: DataFrame, keys: Sequence[str], classes: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class in the confusion matrix or in ``classes``."""
    exploded = extend(
        confusion_counts,
        class_name=f"explode(array_distinct({array([*map(literal, classes), *_CONFUSION_KEYS])}))",
    )
    counts = aggregate_by(
        exploded,
        [*keys, "class_name"],
        support="sum(IF(true_class = class_name, n_rows, 0))",
        n_predicted="sum(IF(predicted_class = class_name, n_rows, 0))",
        n_correct="sum(IF(true_class = class_name AND predicted_class = class_name, n_rows, 0))",
    )
    return extend(
        counts,
        recall=safe_divide("n_correct", "support"),
        precision=safe_divide("n_correct", "n_predicted"),
        f1=safe_divide("2 * n_correct", "support + n_predicted"),
    )


def macro_f1(confusion_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of scored rows and the unweighted mean F1 across classes."""
    return aggregate_by(
        compute_class_metrics(confusion_counts, keys),
        keys,
        n_scored="sum(support)",
        macro_f1=MACRO_F1,
    )


def classification_report(
    confusion_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return support, precision, recall and F1 per class, plus 'macro avg' and 'weighted avg' rows."""
    weights = {"class_name": "1L", "'macro avg'": "1L", "'weighted avg'": "support"}
    entries = array(
        struct(class_name=name, weight=weight) for name, weight in weights.items()
    )
    weighted = compute_class_metrics(confusion_counts, keys).selectExpr(
        *keys, "support", *_METRIC_COLUMNS, f"inline({entries})"
    )
    means = {
        metric: f"sum({metric} * weight) / sum(weight)" for metric in _METRIC_COLUMNS
    }
    return aggregate_by(
        weighted, [*keys, "class_name"], support="sum(support)", **means
    )


def build_dense_confusion_matrix(
    confusion_counts: DataFrame, keys: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return the zero-filled confusion matrix over ``classes``, with row_share and the true class's size_rank."""
    counts = aggregate_by(
        confusion_counts,
        keys,
        counts="map_from_entries(collect_list(struct(array(true_class, predicted_class), n_rows)))",
    )
    for axis in _CONFUSION_KEYS:
        counts = extend(counts, **{axis: f"explode({literal(classes)})"})
    dense_counts = extend(
        counts,
        n_rows="coalesce(try_element_at(counts, array(true_class, predicted_class)), 0)",
    )
    rank_window = over(
        keys, ["support DESC", f"array_position({literal(classes)}, true_class)"]
    )
    return extend(
        dense_counts, support=f"sum(n_rows) {over([*keys, 'true_class'])}"
    ).selectExpr(
        *keys,
        *_CONFUSION_KEYS,
        "n_rows",
        "try_divide(n_rows, support) AS row_share",
        f"dense_rank() {rank_window} AS size_rank",
    )


def pivot_classes(
    df: DataFrame,
    keys: Sequence[str],
    class_column: str,
    value_column: str,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Pivot a long-format DataFrame with one value per group and class into one column per class."""
    return df.groupBy(*keys).pivot(class_column, list(classes)).max(value_column)


def summarize_folds(
    fold_metrics: DataFrame, keys: Sequence[str], metrics: Sequence[str], **totals: str
) -> DataFrame:
    """Compute n_folds, any extra ``totals``, and each metric's mean and sample standard deviation across folds."""
    aggregates = {
        f"{metric}_{suffix}": f"{function}({metric})"
        for metric in metrics
        for suffix, function in (("mean", "avg"), ("sd", "stddev_samp"))
    }
    return aggregate_by(fold_metrics, keys, n_folds="count(*)", **totals, **aggregates)


def rank_runs(confusion_counts: DataFrame) -> DataFrame:
    """Rank runs by descending mean macro-F1 across folds, given confusion counts per run_name and fold_no."""
    runs = aggregate_by(
        macro_f1(confusion_counts, ["run_name", "fold_no"]),
        ["run_name"],
        n_folds="count(*)",
        macro_f1_mean="avg(macro_f1)",
        macro_f1_sd="stddev_pop(macro_f1)",
        macro_f1_worst="min(macro_f1)",
    )
    return extend(
        runs,
        rank_no=f"row_number() {over(order=['round(macro_f1_mean, 9) DESC', 'run_name'])}",
    )


def compare_rules(
    confusion_counts: DataFrame, keys: Sequence[str], classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute macro-F1 over all classes and over attack classes for each rule in the ``rule_confusion`` output."""
    rule_keys = [*keys, "decision_rule"]
    counts = extend(confusion_counts, _changed=f"sum(n_changed) {over(rule_keys)}")
    return aggregate_by(
        compute_class_metrics(counts, [*rule_keys, "_changed"], classes),
        rule_keys,
        macro_f1=MACRO_F1,
        attack_macro_f1=f"avg(f1) FILTER (WHERE {is_attack('class_name')})",
        n_changed="max(_changed)",
    )


def find_false_alarm_sources(
    confusion_counts: DataFrame, keys: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the false-alarm rate on normal traffic and the attack classes it is most often misclassified as."""
    normal_filter = is_normal("true_class")
    normal_counts = extend(
        build_dense_confusion_matrix(
            confusion_counts.filter(normal_filter), keys
        ).filter(normal_filter),
        n_normal=f"sum(n_rows) {over(keys)}",
    )
    alarms = extend(
        normal_counts.filter(is_attack("predicted_class")),
        n_false_alarms=f"sum(n_rows) {over(keys)}",
    )
    order = ["n_rows DESC", f"array_position({literal(CLASSES)}, predicted_class)"]
    return top_n_per_group(alarms, keys, order, top_n, "rank_no").selectExpr(
        *keys,
        "rank_no",
        "predicted_class",
        "n_rows",
        "n_normal",
        "n_false_alarms",
        "n_false_alarms / n_normal AS false_alarm_rate",
    )


def sweep_class_thresholds(
    scored: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Compute precision and recall for ``GUARDED_CLASS`` at each threshold.

    The class is predicted only when it is the argmax and its probability is at least the threshold.
    """
    target_class = literal(GUARDED_CLASS)
    target_scores = scored.selectExpr(
        *keys,
        f"true_class = {target_class} AS is_true",
        f"IF({class_at(argmax(), classes)} = {target_class}, double(array_max(class_probs)), NULL) AS winning",
    )
    points = array(
        struct(
            threshold=threshold,
            support="count_if(is_true)",
            n_alarms=f"count_if(winning >= {threshold})",
            n_correct=f"count_if(winning >= {threshold} AND is_true)",
        )
        for threshold in (literal(float(value)) for value in thresholds)
    )
    sweep = aggregate_by(target_scores, keys, points=points).selectExpr(
        *keys, "inline(points)"
    )
    return extend(
        sweep,
        precision=safe_divide("n_correct", "n_alarms"),
        recall=safe_divide("n_correct", "support"),
    )


def compute_binary_metrics(scored: DataFrame, label: str) -> DataFrame:
    """Return one row of binary classification metrics for ``attack_prob``, with detection counts per rare attack."""
    attack = is_attack(label)
    rare_attack_exprs = {}
    for name in RARE_LABELS:
        rare_attack_exprs[f"{name.lower()}_flows"] = (
            f"count_if({label} = {literal(name)})"
        )
        rare_attack_exprs[f"{name.lower()}_detected"] = (
            f"count_if({label} = {literal(name)} AND {IS_PREDICTED_ATTACK})"
        )
    confusion_exprs = {
        "tp": f"count_if({attack} AND {IS_PREDICTED_ATTACK})",
        "fp": f"count_if(NOT {attack} AND {IS_PREDICTED_ATTACK})",
        "fn": f"count_if({attack} AND NOT {IS_PREDICTED_ATTACK})",
        "tn": f"count_if(NOT {attack} AND NOT {IS_PREDICTED_ATTACK})",
    }
    f1_sum = f"{safe_divide('2 * tp', '2 * tp + fp + fn')} + {safe_divide('2 * tn', '2 * tn + fp + fn')}"
    return aggregate_by(scored, [], **confusion_exprs, **rare_attack_exprs).selectExpr(
        *confusion_exprs,
        f"{safe_divide('tp', 'tp + fn')} AS recall",
        f"{safe_divide('tp', 'tp + fp')} AS precision",
        f"{safe_divide(f1_sum, 'signum(tp + fp + fn) + signum(tn + fp + fn)')} AS macro_f1",
        *rare_attack_exprs,
    )
