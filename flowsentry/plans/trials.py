"""Jobs that evaluate the deployed models on labelled files and retrain the detector where traffic has drifted."""

import logging
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.decisions import IS_PREDICTED_ATTACK, is_below_threshold
from flowsentry.functions.labels import (
    DAY_SECTION,
    to_multiclass_label,
    is_attack,
    is_normal,
)
from flowsentry.functions.sql import is_in, literal
from flowsentry.models.bundle import ModelBundle, load_forest, save_detector
from flowsentry.models.isolation import IsolationForest, fit_detector, score_by_group
from flowsentry.operators import captures, cleaning, detection, metrics, monitoring
from flowsentry.operators.alerts import IS_ALERT
from flowsentry.operators.detection import Cuts
from flowsentry.operators.frames import (
    collect_bounded,
    extend,
    materialise,
    aggregate_by,
)
from flowsentry.operators.ranking import with_running_totals
from flowsentry.operators.sampling import FLOW_ID, TEST_ONE_IN, random_key
from flowsentry.plans.raw_files import build_demo_files
from flowsentry.plans.run_reports import build_confusion_matrix_report
from flowsentry.plans.uploads import write_upload_scores
from flowsentry.schema import DEFAULT_BUDGET
from flowsentry.session import run_concurrently
from flowsentry.sources.csv_folder import input_fingerprint, read_captures
from flowsentry.sources.exports import partition_value
from flowsentry.sources.tables import (
    read_clean_features,
    read_detector_thresholds,
    read_raw_layout,
)
from flowsentry.sources.workspace import CSV_OPTIONS, Report, Workspace

log = logging.getLogger(__name__)

# Minimum number of normal flows needed to estimate a day section's false-alarm rate.
MIN_DRIFT_FLOWS = 20
# Capped because each drifted section gets its own forest, and all forests are sent to the scoring tasks.
MAX_DRIFTED_SECTIONS = 100


def check_demo_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the demo files through the upload pipeline and check each row against the label files.

    A row is a hit if its predicted class and true label are both normal or both attacks.
    """
    workspace = Workspace.open(spark, "check_demo_labels", out_dir, data_dir=data_dir)
    sampled_df = build_demo_files(spark, data_dir, workspace.folder.root)
    demo_folder = workspace.section("demo")
    join_keys = ["mix_name", "row_no"]
    csv_dir = demo_folder.finished("flows")
    scored_uploads = write_upload_scores(
        "check_demo_labels", spark, data_dir, workspace.folder.root, csv_dir, model_dir
    )
    reader = spark.read.options(**CSV_OPTIONS).schema(
        "mix_name string, row_no bigint, true_label string"
    )
    labelled_df = extend(
        scored_uploads.results, mix_name=partition_value("upload_id", "mix_name")
    ).join(reader.csv(demo_folder.finished("labels")).fillna(""), join_keys)
    evaluated_df = materialise(
        extend(labelled_df, hit=f"{IS_ALERT} = {is_attack('true_label')}")
    )
    hit_rates = aggregate_by(
        evaluated_df,
        ["mix_name"],
        n_rows="count(*)",
        n_hits="count_if(hit)",
        hit_rate="avg(int(hit))",
    )
    workspace.section("reports").write_reports(
        {"demo_hits": Report(hit_rates, ["mix_name"])}
    )
    joined_df = evaluated_df.join(
        sampled_df.select(*join_keys, "flow_id"), join_keys
    ).join(hit_rates, "mix_name")
    output_cols = [
        "flow_id",
        "true_label",
        "class_name",
        "verdict",
        "anomalous",
        "hit",
        "n_rows",
        "hit_rate",
    ]
    return joined_df.select(*join_keys, *output_cols)


def evaluate_on_new_captures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    model_dir: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Evaluate the stored models on another network's captures, counting attacks each detects and those all miss.

    The captures are cleaned the same way as training data, but no model is trained. Returns one row per label.
    """
    model_dir = model_dir or data_dir
    fingerprint = input_fingerprint(spark, data_dir, "capture_lines", csv_dir, quoted)
    workspace = Workspace.open(
        spark,
        "evaluate_on_new_captures",
        out_dir,
        captures=fingerprint,
        model_dir=model_dir,
    )
    files, bundle = run_concurrently(
        spark,
        [
            partial(read_captures, spark, data_dir, csv_dir, quoted),
            partial(ModelBundle.load, spark, model_dir),
        ],
    )
    typed_df = captures.typed_rows(
        files, read_raw_layout(spark, model_dir)
    ).withColumnRenamed("row_no", "flow_id")
    deduplicated_df = materialise(cleaning.deduplicate_and_featurize(typed_df))
    scored_df = bundle.score(deduplicated_df.filter("outcome = 'kept'"))
    scored_df = materialise(
        scored_df.selectExpr(
            "source_file", "label", "assigned_class", "attack_prob", "forest_score"
        )
    )

    classes = bundle.multiclass.classes
    confusion_counts = materialise(
        metrics.confusion(monitoring.with_classes(scored_df, "label", classes), [])
    )
    false_alarms = detection.false_alarms(
        scored_df, bundle.cuts.only("forest"), "label"
    )
    workspace.section("reports/new_captures").write_reports(
        {
            "rows_per_outcome": Report(
                cleaning.count_outcomes(deduplicated_df), ["n_rows DESC"]
            ),
            "per_class": Report(
                metrics.compute_class_metrics(confusion_counts, [], classes),
                ["class_name"],
            ),
            "macro_f1": Report(metrics.macro_f1(confusion_counts, [])),
            "confusion": build_confusion_matrix_report(
                metrics.build_dense_confusion_matrix(confusion_counts, [], classes),
                [],
                classes,
            ),
            "false_alarms": Report(
                false_alarms, ["budget_pct", "source_file"], may_grow=True
            ),
        }
    )
    is_alert = is_attack("assigned_class")
    is_anomalous = is_below_threshold(bundle.cuts.forest())
    is_classified_as_attack = f"({is_alert} OR {IS_PREDICTED_ATTACK})"
    return aggregate_by(
        scored_df,
        ["label"],
        n_flows="count(*)",
        n_right_class=f"count_if(assigned_class = {to_multiclass_label()})",
        n_alerts=f"count_if({is_alert})",
        n_called_attack=f"count_if({IS_PREDICTED_ATTACK})",
        n_anomalous=f"count_if({is_anomalous})",
        n_detector_only=f"count_if({is_anomalous} AND NOT {is_classified_as_attack})",
        n_unflagged=f"count_if(NOT {is_anomalous} AND NOT {is_classified_as_attack})",
        flagged_share=f"count_if({is_anomalous} OR {is_classified_as_attack}) / count(*)",
    )


def retrain_detector_on_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain the stored detector for each day section where it exceeds its false-alarm budget.

    Each drifted section gets a forest trained on 80% of its normal flows, saved under ``detectors``.
    Returns the clean flows of those sections with their old and new scores.
    """
    model_dir = model_dir or data_dir
    workspace = Workspace.open(
        spark,
        "retrain_detector_on_drift",
        out_dir,
        data_dir=data_dir,
        model_dir=model_dir,
    )
    stored_thresholds = read_detector_thresholds(spark, model_dir).only("forest")
    scored_df = load_forest(spark, model_dir).score(
        extend(read_clean_features(spark, data_dir), day_section=DAY_SECTION)
    )
    flows = materialise(
        scored_df.select("flow_id", "day_section", "label", "features", "forest_score")
    )

    false_alarm_rates = detection.false_alarms(
        flows, stored_thresholds, "label", "day_section"
    ).filter(f"budget_pct = {DEFAULT_BUDGET}")
    has_drifted = (
        f"n_normal >= {MIN_DRIFT_FLOWS} AND 100 * n_flagged > budget_pct * n_normal"
    )
    false_alarm_rates = materialise(extend(false_alarm_rates, drifted=has_drifted))
    drifted_sections = sorted(
        row.day_section
        for row in collect_bounded(
            false_alarm_rates.filter("drifted"), MAX_DRIFTED_SECTIONS
        )
    )
    log.info("Sections over budget: %s", ", ".join(drifted_sections) or "none")

    drifted_df = materialise(
        _add_training_flag(flows.filter(is_in("day_section", drifted_sections)))
    )
    detectors = run_concurrently(
        spark,
        [
            partial(_load_or_train_section_detector, workspace, drifted_df, section)
            for section in drifted_sections
        ],
    )
    rescored_df = materialise(
        _add_new_scores(drifted_df, dict(zip(drifted_sections, detectors, strict=True)))
    )

    was_anomalous = is_below_threshold(stored_thresholds.forest(), "stored_score")
    holdout_metrics = aggregate_by(
        rescored_df.filter("NOT in_training"),
        ["day_section"],
        n_normal=f"count_if({is_normal()})",
        false_alarms_before=f"count_if({is_normal()} AND {was_anomalous})",
        false_alarms_after=f"count_if({is_normal()} AND anomalous)",
        n_attacks=f"count_if({is_attack()})",
        caught_before=f"count_if({is_attack()} AND {was_anomalous})",
        caught_after=f"count_if({is_attack()} AND anomalous)",
    )
    workspace.section("reports/drift").write_reports(
        {
            "stored_false_alarms": Report(false_alarm_rates, ["day_section"]),
            "before_and_after": Report(holdout_metrics, ["day_section"]),
        }
    )
    return rescored_df


def _add_training_flag(flows: DataFrame) -> DataFrame:
    """Add ``in_training``, true for each section's normal flows except a random 20% holdout (rounded up)."""
    normal_df = flows.filter(is_normal()).selectExpr(
        "flow_id", "day_section", f"{random_key(FLOW_ID, 'drift')} AS key"
    )
    numbered_df = with_running_totals(
        materialise(normal_df), ["day_section"], ["key", "flow_id"], seat="1L"
    )
    joined_df = flows.join(numbered_df.select("flow_id", "seat"), "flow_id", "left")
    return extend(
        joined_df, in_training=f"coalesce(seat % {TEST_ONE_IN} <> 1, false)"
    ).drop("seat")


def _load_or_train_section_detector(
    workspace: Workspace, flows: DataFrame, section: str
) -> tuple[IsolationForest, Cuts]:
    """Load a day section's detector, training and saving it first if it does not exist."""
    spark = workspace.spark
    train_df = flows.filter(f"in_training AND day_section = {literal(section)}")
    stage_name = f"detectors/day_section={quote(section, safe='')}"

    def train(path: str) -> None:
        # Training scans its input three times, so materialise it to avoid rescanning the other sections.
        save_detector(
            spark,
            path,
            *fit_detector(materialise(train_df.select("flow_id", "features"))),
        )

    path = workspace.stage(stage_name, train)
    return load_forest(spark, path), read_detector_thresholds(spark, path)


def _add_new_scores(
    flows: DataFrame, detectors: Mapping[str, tuple[IsolationForest, Cuts]]
) -> DataFrame:
    forests = {section: forest for section, (forest, _) in detectors.items()}
    threshold_entries = ", ".join(
        f"{literal(section)}, {literal(thresholds.forest())}"
        for section, (_, thresholds) in detectors.items()
    )
    scored_df = score_by_group(
        flows.withColumnRenamed("forest_score", "stored_score"), "day_section", forests
    )
    return extend(
        scored_df,
        new_cut=f"CAST(map({threshold_entries}) AS MAP<STRING, DOUBLE>)[day_section]",
    ).selectExpr(
        *("flow_id", "day_section", "label", "in_training", "stored_score"),
        "forest_score AS new_score",
        "new_cut",
        "forest_score < new_cut AS anomalous",
    )
