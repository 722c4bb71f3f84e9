"""Corpus report jobs. Each applies one operator to a full table and reports texts as SHA-256 digests.

``data_dir`` contains ``documents``, ``benchmark``, ``pages`` and ``conversations``, each as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.sql import literal
from flowsentry.llm.chat import format_chats
from flowsentry.llm.contamination import measure_contamination
from flowsentry.llm.expressions import split_words
from flowsentry.llm.frames import read_corpus_table
from flowsentry.llm.jaccard import JaccardJoin, SimilarityConfig
from flowsentry.llm.lines import drop_repeated_lines
from flowsentry.llm.personal_data import PATTERN_KINDS, detect_pii, build_masking_edits
from flowsentry.llm.phrase_index import PhraseIndex
from flowsentry.llm.pieces import PieceModel, encode_pieces
from flowsentry.llm.quality import BASE_THRESHOLDS, evaluate_quality, passes_quality
from flowsentry.llm.repeats import remove_repeats
from flowsentry.llm.span_tagger import SpanTagger
from flowsentry.llm.token_counts import TokenCounter, apply_edits, count_tokens
from flowsentry.llm.urls import UrlRule, evaluate_urls

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
CLOSE_COPIES = SimilarityConfig(shingle_words=4, threshold=0.85)

_PAGE_FURNITURE = (
    r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
)
_TAG = "<[^<>]*+>"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of at least 35 words that occur more than once."""
    deduplicated = remove_repeats(_texts(spark, data_dir))
    return deduplicated.withColumn("kept", F.expr(split_words("text"))).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def token_counts_after_masking(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after masking email and IP addresses and card and phone numbers."""
    counter = TokenCounter.load(ranks_path)
    docs = detect_pii(_texts(spark, data_dir))
    with_counts = count_tokens(docs, counter).withColumns(
        {
            "n_tokens_before": F.col("n_tokens"),
            "edits": F.expr(build_masking_edits("personal_data")),
        }
    )
    return apply_edits(with_counts, counter).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_masked",
        "n_edits",
        "n_reencoded_chars",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Summarise each document's SentencePiece token ids, including the EOS id, and their decoded text."""
    docs = _texts(spark, data_dir)
    return tokenize_documents(docs, PieceModel.load(model_path)).drop("token_ids")


def tokenize_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count, and digests of the ids and the decoded text."""
    return encode_pieces(
        docs.select("doc_id", "text"), model, round_trip=True
    ).selectExpr(
        "doc_id",
        "token_ids",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag coverage of at least 5%."""
    index = PhraseIndex.build(_texts(spark, data_dir))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's quality failure rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text_expr = rf"regexp_replace(regexp_replace(html, {literal(_PAGE_FURNITURE)}, ''), {literal(_TAG)}, '\n')"
    quality_results = pages.filter("html IS NOT NULL").selectExpr(
        "url", f"NOT {passes_quality(text_expr)} AS is_bad"
    )
    verdicts = evaluate_urls(pages, quality_results, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_floor"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its failed quality rules."""
    base_measures = literal([threshold.measure for threshold in BASE_THRESHOLDS])
    return evaluate_quality(_texts(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"arrays_overlap(failed_rules, {base_measures}) AS base_failed",
        "kept",
        "concat_ws(',', failed_rules) AS failed_rules",
    )


def build_pii_report(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Train a tagger on ``training_docs`` and list each document's PII spans as ``kind:start:end``.

    ``spans`` contains all detections; the counts and ``base_sha256`` cover only the regex matches.
    """

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    with_pii = detect_pii(docs, SpanTagger.fit(training_docs))
    return with_pii.withColumn(
        "certain", F.expr("filter(personal_data, span -> span.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans('certain')}, 256) AS base_sha256",
        f"{format_spans('personal_data')} AS spans",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines shared by three or more documents from all but the last."""
    deduplicated = drop_repeated_lines(_texts(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text and report the repairs applied to make its roles valid."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    groups = JaccardJoin(_texts(spark, data_dir), CLOSE_COPIES).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
