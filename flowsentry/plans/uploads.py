"""Jobs that validate, score and triage uploaded flow files.

``csv_dir`` is a directory of CSV files to read instead of upload_lines; set ``quoted`` if their fields may be quoted.
``model_dir`` points to a published bundle to use instead of the models and header in the input tables,
and ``cuts_dir`` points to recalibrated detector thresholds.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowsentry.models.bundle import ModelBundle, load_classifier
from flowsentry.models.explanation import explain_alerts, get_top_reasons
from flowsentry.operators import alerts
from flowsentry.operators.alerts import AlertFilter
from flowsentry.operators.detection import Cuts
from flowsentry.operators.frames import materialise, aggregate_by, union_all
from flowsentry.operators.uploads import UPLOADED_FLOW_KEY, Uploads
from flowsentry.schema import DEFAULT_BUDGET
from flowsentry.session import run_concurrently
from flowsentry.sources.csv_folder import input_fingerprint, read_uploads
from flowsentry.sources.exports import export_results
from flowsentry.sources.tables import (
    read_detector_thresholds,
    read_feature_display_names,
    read_raw_layout,
)
from flowsentry.sources.workspace import Report, Workspace

log = logging.getLogger(__name__)

# Each filter is paired with the false-alarm budget that selects its anomaly threshold.
TRIAGE_FILTERS = (
    (AlertFilter("all"), 1.0),
    (
        AlertFilter(
            "sure_quiet", ("DoS Hulk", "PortScan"), min_confidence=0.9, anomalous=False
        ),
        1.0,
    ),
    (AlertFilter("odd", anomalous=True), 2.0),
)


class ScoredUploads(NamedTuple):
    """The workspace, stored result table and detector thresholds of an upload scoring run."""

    workspace: Workspace
    results: DataFrame
    cuts: Cuts


def validate_uploads(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """Report whether each upload can be scored and which columns and rows fail validation."""
    uploads = _read_uploads(spark, data_dir, csv_dir, quoted)
    return uploads.validation(materialise(uploads.checked_rows().drop("features")))


def upload_findings(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """List the user-facing errors, warnings and notices for each upload, in order."""
    uploads = _read_uploads(spark, data_dir, csv_dir, quoted)
    return uploads.findings(uploads.checked_rows())


def upload_bad_cells(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """List every invalid cell that caused an uploaded row to be excluded from scoring."""
    return _read_uploads(spark, data_dir, csv_dir, quoted).bad_cells()


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    model_dir: str | None = None,
    cuts_dir: str | None = None,
    budget_pct: float = DEFAULT_BUDGET,
    quoted: bool = False,
) -> DataFrame:
    """Predict an attack type, attack probability and anomaly score for each valid uploaded flow.

    Blocked files and excluded rows never fail the job. They are recorded in the ``validation`` table, and
    ``upload_log`` holds the flow and alert counts per upload. Stored scores are reused while the input
    files are unchanged; if they change, reusing the same ``out_dir`` is an error.
    """
    scored_uploads = write_upload_scores(
        "score_uploads", spark, data_dir, out_dir, csv_dir, model_dir, cuts_dir, quoted
    )
    return alerts.apply_anomaly_threshold(
        scored_uploads.results, scored_uploads.cuts.forest(budget_pct)
    )


def triage_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    model_dir: str | None = None,
    cuts_dir: str | None = None,
    quoted: bool = False,
    filters: Sequence[tuple[AlertFilter, float]] = TRIAGE_FILTERS,
) -> DataFrame:
    """Score uploads and write the exports, review queue and summary for analysts.

    Returns each filter's alerts as read back from its export. Pass the ``out_dir`` of an earlier run
    of this job or ``score_uploads`` to apply additional filters and budgets without rescoring.
    """
    workspace, results, thresholds = write_upload_scores(
        "triage_uploads", spark, data_dir, out_dir, csv_dir, model_dir, cuts_dir, quoted
    )

    def export_and_log(name: str, df: DataFrame, budget_pct: float) -> DataFrame:
        exported_df = export_results(workspace, name, df, budget_pct)
        counts = alerts.review_load(exported_df, ["upload_id"])
        log_entries = counts.selectExpr(
            "upload_id", "n_flows", "n_alerts", f"{budget_pct}D AS budget_pct"
        )
        workspace.section("export_log").export(name, log_entries)
        return exported_df

    def export_alerts(alert_filter: AlertFilter, budget_pct: float) -> DataFrame:
        workspace.pin(f"filter_{alert_filter.name}", (alert_filter, budget_pct))
        filtered_df = alerts.apply_anomaly_threshold(
            results, thresholds.forest(budget_pct)
        ).filter(alert_filter.condition())
        return alerts.filter_alerts(
            export_and_log(f"alerts/{alert_filter.name}", filtered_df, budget_pct),
            [alert_filter],
        )

    class_summary = aggregate_by(
        results,
        ["upload_id", "class_name"],
        n_flows="count(*)",
        mean_confidence="avg(confidence)",
    )
    reports = {
        "anomalous_flows": Report(
            results.filter("anomalous"),
            ["upload_id", "forest_score", "row_no"],
            may_grow=True,
        ),
        "classes": Report(
            class_summary, ["upload_id", "n_flows DESC", "class_name"], may_grow=True
        ),
        "review_load": Report(
            alerts.review_load(results, ["upload_id"]), ["upload_id"], may_grow=True
        ),
    }
    _, _, *exported_alerts = run_concurrently(
        spark,
        [
            partial(export_and_log, "results", results, DEFAULT_BUDGET),
            partial(workspace.section("reports/triage").write_reports, reports),
            *(partial(export_alerts, *filter_spec) for filter_spec in filters),
        ],
    )
    return union_all(exported_alerts)


def write_upload_scores(
    job_name: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    csv_dir: str | None,
    model_dir: str | None = None,
    cuts_dir: str | None = None,
    quoted: bool = False,
) -> ScoredUploads:
    """Write the scores, validation and upload_log tables at the default budget, unless they exist in ``out_dir``."""
    model_dir = model_dir or data_dir
    fingerprint = input_fingerprint(spark, data_dir, "upload_lines", csv_dir, quoted)
    workspace = Workspace.open(
        spark,
        job_name,
        out_dir,
        uploads=fingerprint,
        model_dir=model_dir,
        cuts_dir=cuts_dir,
    )
    if workspace.finished("upload_log"):
        results = spark.read.parquet(workspace.finished("scores"))
        return ScoredUploads(
            workspace, results, read_detector_thresholds(spark, cuts_dir or model_dir)
        )

    def parse_uploads() -> tuple[Uploads, DataFrame]:
        files = _read_uploads(spark, data_dir, csv_dir, quoted, model_dir)
        return files, materialise(files.checked_rows())

    (uploads, checked_rows), bundle = run_concurrently(
        spark, [parse_uploads, partial(ModelBundle.load, spark, model_dir, cuts_dir)]
    )
    results, validation = run_concurrently(
        spark,
        [
            lambda: workspace.table("scores", lambda: score_rows(checked_rows, bundle)),
            lambda: workspace.table(
                "validation", lambda: uploads.validation(checked_rows)
            ),
        ],
    )
    upload_summary = validation.select("upload_id", "status", "rows_excluded").join(
        alerts.review_load(results, ["upload_id"]), "upload_id", "left"
    )
    totals = aggregate_by(
        workspace.table("upload_log", lambda: upload_summary.fillna(0)),
        [],
        n_flows="sum(n_flows)",
        n_alerts="sum(n_alerts)",
        n_blocked="count_if(status <> 'ok')",
        n_excluded="sum(rows_excluded)",
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Scored %s flows, with %s alerts; %s uploads blocked and %s rows excluded",
            *totals.first(),
        )
    return ScoredUploads(workspace, results, bundle.cuts)


def score_rows(checked_rows: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Score the valid rows from ``Uploads.checked_rows`` and return the result table at the default budget."""
    return alerts.build_result_table(
        bundle.score(checked_rows.filter("is_valid")),
        UPLOADED_FLOW_KEY,
        bundle.cuts.forest(),
    )


def explain_upload_alerts(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    model_dir: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Return the top eight contributing features for each alert in the uploads, with their uploaded values."""
    bundle_dir = model_dir or data_dir
    valid_df = (
        _read_uploads(spark, data_dir, csv_dir, quoted, bundle_dir)
        .checked_rows()
        .filter("is_valid")
    )
    explanations = explain_alerts(
        valid_df, load_classifier(spark, bundle_dir, "multiclass"), UPLOADED_FLOW_KEY
    )
    return get_top_reasons(
        explanations, read_feature_display_names(spark, data_dir), UPLOADED_FLOW_KEY
    )


def _read_uploads(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None,
    quoted: bool,
    model_dir: str | None = None,
) -> Uploads:
    read_files = partial(read_uploads, spark, data_dir, csv_dir, quoted)
    return Uploads(
        *run_concurrently(
            spark, [read_files, partial(read_raw_layout, spark, model_dir or data_dir)]
        )
    )
