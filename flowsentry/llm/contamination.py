"""Measure benchmark contamination in training documents and drop the contaminated ones."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from flowsentry.llm.expressions import DOC_KEY, merge_spans, sum_span_lengths
from flowsentry.llm.frames import pack_row, checkpoint_and_release_shuffles, unpack_row
from flowsentry.llm.phrase_index import PhraseIndex
from flowsentry.operators.frames import extend, aggregate_by


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark window matches cover at least ``min_share`` of its words."""

    window_words: int = 13
    slop: int = 0
    min_share: float = 0.05


def measure_contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc`` (the row key), ``doc_id``, ``n_words`` and contamination metrics for each indexed row.

    ``hits`` holds the merged word ranges that matched, ``n_hit`` their total length and ``item_ids`` the
    distinct matched items, sorted as strings. A document with no matches, such as a null or empty one, is
    not ``contaminated``. Items with a null id count towards ``hits`` but are omitted from ``item_ids``.
    """
    matches_df = index.search(benchmark_df, rule.window_words, rule.slop)
    hits_df = aggregate_by(
        matches_df,
        ["doc"],
        spans="collect_set(struct(start, end))",
        items="collect_set(item_ids)",
    )
    metrics_df = index.documents.join(hits_df, "doc", "left").selectExpr(
        "doc",
        "doc.id AS doc_id",
        "CAST(n_words AS BIGINT) AS n_words",
        f"coalesce({merge_spans('spans')}, array()) AS hits",
        "coalesce(sort_array(array_distinct(flatten(items))), array()) AS item_ids",
    )
    threshold = Fraction(str(rule.min_share)).limit_denominator()
    is_contaminated = f"n_hit > 0 AND {threshold.denominator} * n_hit >= {threshold.numerator} * n_words"
    return extend(
        extend(metrics_df, n_hit=sum_span_lengths("hits")), contaminated=is_contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. An empty benchmark drops nothing."""
    contaminated_df = measure_contamination(
        PhraseIndex.build(docs), benchmark_df, rule
    ).filter("contaminated")
    return unpack_row(
        pack_row(docs, doc=DOC_KEY).join(
            checkpoint_and_release_shuffles(contaminated_df.select("doc").distinct()),
            "doc",
            "left_anti",
        )
    )
