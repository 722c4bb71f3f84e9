"""Exploratory data analysis jobs that profile the consolidated flows before modelling."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowsentry.functions.sql import array, literal, struct
from flowsentry.operators import correlation, distributions, duplicates, quality
from flowsentry.operators.cleaning import recode_window_measures
from flowsentry.operators.frames import collect_bounded, aggregate_by, union_all
from flowsentry.schema import INDICATORS, MEASURES
from flowsentry.session import run_concurrently
from flowsentry.sources.tables import read_clean_flows, read_clean_labels, read_table
from flowsentry.sources.workspace import Report, Workspace

log = logging.getLogger(__name__)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class imbalance as the count, percentage and imbalance ratio of each label."""
    return distributions.label_shares(read_table(spark, data_dir, "flows"))


def label_section_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate labels by day section to check whether days can be used as cross-validation folds."""
    return distributions.labels_by_section(read_table(spark, data_dir, "flows"))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the infinite, missing and negative values in each affected column."""
    return quality.column_profile(read_table(spark, data_dir, "flows"))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values and duplicate rows per capture file, with an 'ALL FILES' total row."""
    return quality.file_summary(read_table(spark, data_dir, "flows"))


def file_worst_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most affected columns per file and issue type (infinite, missing or negative)."""
    return quality.worst_columns(read_table(spark, data_dir, "flows"))


def negative_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's negative values to distinguish not-applicable sentinels from capture errors."""
    return quality.negative_census(read_table(spark, data_dir, "flows"))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for all measures, including exact medians, and flag constant columns."""
    return distributions.describe(read_table(spark, data_dir, "flows"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all measures in one pass, using approximate quantiles with a rank error of at most 0.001."""
    return distributions.sketch_measures(read_table(spark, data_dir, "flows"))


def normal_attack_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale box plot statistics of four skewed measures for normal and attack traffic."""
    return distributions.box_stats(read_table(spark, data_dir, "flows"))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows deduplication removes for each label."""
    return duplicates.duplicate_impact(read_table(spark, data_dir, "flows"))


def approx_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct flow count per label without the cost of exact deduplication."""
    return duplicates.estimate_duplicates(read_table(spark, data_dir, "flows"))


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file's overlap with other files, which would cause data leakage if it were the test set."""
    return duplicates.shared_between_files(read_table(spark, data_dir, "flows"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical flows with conflicting labels, which deduplication does not remove."""
    return duplicates.label_conflicts(read_table(spark, data_dir, "flows"))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics for a classifier that always predicts the majority class."""
    return distributions.majority_scores(read_clean_labels(spark, data_dir))


def raw_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures on the uncleaned flows and flag redundant pairs."""
    return correlation.correlation_pairs(read_table(spark, data_dir, "flows"), MEASURES)


def correlation_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find blocks of highly correlated columns; the models should use one column per block."""
    workspace = Workspace.open(spark, "correlation_blocks", out_dir, data_dir=data_dir)
    return write_correlation_blocks(workspace, read_clean_flows(spark, data_dir))


def write_correlation_blocks(workspace: Workspace, flows: DataFrame) -> DataFrame:
    """Write the correlation blocks of clean flows, plus a separate report of blocks without exactly one feature."""
    pairs = correlation.correlation_pairs(
        recode_window_measures(flows), [*MEASURES, *INDICATORS.values()]
    )
    blocks = correlation.redundant_blocks(pairs)
    report_df = blocks.selectExpr(
        "array_join(members, ' ') AS members", "* EXCEPT (first_member, members)"
    )
    blocks_to_review = report_df.filter("n_features <> 1")
    workspace.section("reports/correlation").write_reports(
        {
            "blocks": Report(report_df, ["members"]),
            "blocks_to_review": Report(blocks_to_review, ["members"]),
        }
    )
    for block in collect_bounded(blocks_to_review):
        log.warning(
            "The models use %d of these redundant columns: %s",
            block.n_features,
            block.members,
        )
    return blocks


class _ReportSection(NamedTuple):
    """The transformation, sort order and summary aggregates for one section of the exploration report."""

    compute: Callable[[DataFrame], DataFrame]
    order: list[str]
    findings: dict[str, str]


_REPORT_SECTIONS = {
    "classes": _ReportSection(
        distributions.label_shares,
        ["n_flows DESC", "label"],
        {
            "labels": "count(*)",
            "attack_pct": "max(attack_pct)",
            "largest_over_smallest": "max(times_rarer)",
        },
    ),
    "day_sections": _ReportSection(
        distributions.labels_by_section,
        ["day_section", "label"],
        {"labels_in_one_section": "count_if(label_sections = 1 AND n_flows > 0)"},
    ),
    "file_quality": _ReportSection(
        quality.file_summary,
        ["source_file"],
        {name: f"max({name})" for name in ("n_rows", "spoiled_rows", "duplicate_rows")},
    ),
    "column_quality": _ReportSection(
        quality.column_profile,
        ["unusable_pct DESC", "column_name"],
        {"affected_columns": "count(*)", "worst_unusable_pct": "max(unusable_pct)"},
    ),
    "negative_values": _ReportSection(
        quality.negative_census,
        ["n_negative DESC", "measure"],
        {
            "measures_with_code": "count_if(only_code)",
            "measures_with_errors": "count_if(NOT only_code)",
        },
    ),
    "duplicates": _ReportSection(
        duplicates.duplicate_impact,
        ["lost_pct DESC", "label"],
        {"worst_lost_pct": "max(lost_pct)", "largest_group": "max(largest_group)"},
    ),
    "statistics": _ReportSection(
        distributions.describe,
        ["measure"],
        {"constant_measures": "count_if(is_constant)"},
    ),
    "correlations": _ReportSection(
        partial(correlation.correlation_pairs, columns=MEASURES),
        ["measure_a", "measure_b"],
        {"redundant_pairs": "count_if(redundant)"},
    ),
    "normal_versus_attack": _ReportSection(
        distributions.box_stats,
        ["measure", "traffic"],
        {
            f"{name}_log_median_gap": f"sum(IF(traffic = 'Attack', q2, -q2)) FILTER (WHERE measure = '{name}')"
            for name in distributions.SKEWED_MEASURES
        },
    ),
}


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all exploration report tables and return the key findings of each section."""
    workspace = Workspace.open(spark, "exploration_report", out_dir, data_dir=data_dir)
    return write_exploration_report(workspace, read_table(spark, data_dir, "flows"))


def write_exploration_report(workspace: Workspace, flows: DataFrame) -> DataFrame:
    """Profile uncleaned flows, write each section as Parquet and CSV, and return (section, finding, value) rows."""
    tables = workspace.section("exploration")
    reports = workspace.section("reports/exploration")

    def write_section(name: str, section: _ReportSection) -> DataFrame:
        table = tables.table(name, lambda: section.compute(flows))
        csv_exprs = (
            f"string({column}) AS {column}" if "array" in dtype else column
            for column, dtype in table.dtypes
        )
        is_per_file = "source_file" in section.order
        reports.write_reports(
            {
                name: Report(
                    table.selectExpr(*csv_exprs), section.order, may_grow=is_per_file
                )
            }
        )
        findings = array(
            struct(finding=literal(key), value=f"double({sql})")
            for key, sql in section.findings.items()
        )
        return aggregate_by(table, [], findings=findings).selectExpr(
            f"{literal(name)} AS section", "inline(findings)"
        )

    return union_all(
        run_concurrently(
            workspace.spark,
            [partial(write_section, *item) for item in _REPORT_SECTIONS.items()],
        )
    )
