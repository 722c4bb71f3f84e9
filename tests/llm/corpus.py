"""Small test corpora and plain-Python reference implementations for the text operators."""

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators.frames import create_local_df

type Doc = tuple[int | None, str | None]

# Synthetic texts that deliberately cover null, whitespace and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "\t a\x0bb\x0cc\r\n",
    "É\u00a0é\u2003x\x85y \x1c",
    "\U0001f600 \x00 \ufffd",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "digest",
    "keep",
    "words",
    "lines",
    "size",
    "counts",
    "start",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Build a three-partition documents DataFrame, adding each conflicting column with its name as the value."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, asserting that any conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    if "a.b" in df.columns:
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = (
        pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        .select(columns)
        .to_pylist()
    )
    return [tuple(row.values()) for row in rows]


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
