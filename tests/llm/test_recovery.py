"""Tests that multi-step operators return the same rows after executors lose shuffle output and cached data."""

import random
from unittest import mock

import pytest

from flowsentry.llm import frames, jobs
from flowsentry.operators.frames import materialise, create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    results,
)


def simulate_executor_loss(spark) -> None:
    """Simulate losing a local session's only executor by dropping its shuffle output and cached RDDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write synthetic near-duplicate groups with a shared footer, and a benchmark item that overlaps one group."""
    rng = random.Random(23)
    data_dir = tmp_path_factory.mktemp("recovery")
    originals = [random_words(rng, 200) for _ in range(6)]
    footer = " ".join(random_words(rng, 8))
    texts = [
        f"{' '.join(apply_random_edits(rng, words, n_edits))}\n{footer}"
        for words in originals
        for n_edits in range(4)
    ]
    documents(spark, enumerate([*EDGE_CASE_TEXTS, *texts])).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_local_df(
        spark, [(1, " ".join(originals[0][:30]))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "has_effect"),
    [
        (jobs.repeated_passages, "n_removed > 0"),
        (jobs.benchmark_contamination, "contaminated"),
        (jobs.repeated_lines, "n_dropped > 0"),
        (jobs.near_copy_groups, "component_id < doc_id"),
    ],
)
def test_output_is_unchanged_by_executor_loss_after_each_step(
    spark, corpus_dir, job, has_effect
):
    def materialise_with_executor_loss(df):
        materialised_df = materialise(df)
        simulate_executor_loss(spark)
        return materialised_df

    def collect_rows(df) -> list[tuple]:
        return results(
            df.selectExpr("*", f"{has_effect} AS has_effect"), *df.columns, "has_effect"
        )

    expected = collect_rows(job(spark, corpus_dir))
    with mock.patch.object(frames, "materialise", materialise_with_executor_loss):
        recovered_df = job(spark, corpus_dir)
    simulate_executor_loss(spark)
    assert any(row[-1] for row in expected)
    assert collect_rows(recovered_df) == expected
