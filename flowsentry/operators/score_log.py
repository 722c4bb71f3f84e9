"""Deduplicate the model score log and join it to the labels that analysts add later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.decisions import class_at, thresholded_argmax, argmax
from flowsentry.operators.frames import extend, aggregate_by
from flowsentry.schema import CLASSES

LOGGED_FLOW_KEY = ["batch_id", "row_no"]


def assign_classes(scored_df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add class_no, assigned_class, confidence and overruled (threshold overrode the argmax) from ``class_probs``."""
    return extend(
        extend(scored_df, class_no=thresholded_argmax(classes)),
        assigned_class=class_at("class_no", classes),
        confidence="class_probs[class_no]",
        overruled=f"class_no <> {argmax()}",
    )


def deduplicate_score_log(
    score_log_df: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return one row per logged flow, with the columns added by ``assign_classes``.

    ``condition`` may reference those columns. Redelivered rows are identical, so the filter runs
    before deduplication. Only the columns used downstream are shuffled.
    """
    # Fixed-width columns let Spark deduplicate with a hash aggregate instead of a sort aggregate.
    deduplicated_df = (
        assign_classes(score_log_df)
        .filter(condition)
        .drop("assigned_class")
        .dropDuplicates(LOGGED_FLOW_KEY)
    )
    return extend(deduplicated_df, assigned_class=class_at("class_no"))


def get_latest_labels(reviews_df: DataFrame) -> DataFrame:
    """Return each flow's latest non-null true_label and its labelled_at, breaking ties by smallest label."""
    age_expr = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - labelled_at"
    latest_df = aggregate_by(
        reviews_df.filter("true_label IS NOT NULL"),
        LOGGED_FLOW_KEY,
        review=f"min(struct({age_expr} AS age, true_label, labelled_at))",
    )
    return latest_df.selectExpr(
        *LOGGED_FLOW_KEY, "review.true_label", "review.labelled_at"
    )


def join_reviewed_flows(
    score_log_df: DataFrame, reviews_df: DataFrame, condition: str = "true"
) -> DataFrame:
    """Inner join the deduplicated score log to the latest labels. Each side is shuffled once, on the flow key."""
    return deduplicate_score_log(score_log_df, condition).join(
        get_latest_labels(reviews_df).drop("labelled_at"), LOGGED_FLOW_KEY
    )
