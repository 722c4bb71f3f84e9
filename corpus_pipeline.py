"""Training data pipeline: quality filtering, deduplication, decontamination and tokenization.

``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous stage, and all but the last preserve the input columns. Empty input produces
empty output; see each operator for how it handles null texts and null or duplicate ids.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.contamination import drop_contaminated
from flowsentry.llm.frames import pack_row, read_corpus_table, unpack_row
from flowsentry.llm.jaccard import drop_near_duplicates
from flowsentry.llm.jobs import tokenize_documents
from flowsentry.llm.lines import drop_repeated_lines
from flowsentry.llm.pieces import PieceModel
from flowsentry.llm.quality import passes_quality
from flowsentry.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return docs.filter(passes_quality("text"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents with no lines left."""
    deduped_df = drop_repeated_lines(
        pack_row(docs, doc_id="doc_id", text="text")
    ).filter("n_dropped < n_lines")
    length_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return unpack_row(deduped_df, text="text", **length_cols)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match benchmark items."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return tokenize_documents(docs, PieceModel.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each stage's output as Parquet. Reuse ``out_dir`` to resume a run."""
    workspace = Workspace.open(spark, "corpus_pipeline", out_dir, sf_dir=sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name, partial(stage, spark, docs, sf_dir))
    return docs
