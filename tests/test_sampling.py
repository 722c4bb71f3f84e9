"""Tests for splits, folds, sampling and rebalancing: exact sizes, randomness and reproducibility."""

import math

import numpy as np
import pandas as pd
import pytest

from flowsentry.operators import sampling
from flowsentry.schema import WEB_LABELS
from tests.comparison import assert_same_rows, read_csv

DETERMINISTIC_OPERATIONS = {
    "shuffle": lambda flows: sampling.shuffle(flows, "no"),
    "draw": lambda flows: sampling.draw(flows, 40, "test"),
    "draw_per_group": lambda flows: sampling.draw_per_group(
        flows, ["label"], 25, "test"
    ),
    "draw_with_replacement": lambda flows: sampling.draw_with_replacement(flows, 300),
    "split": sampling.split_flows,
}


@pytest.mark.parametrize("operator", DETERMINISTIC_OPERATIONS)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, operator):
    flows = spark.range(3000).selectExpr(
        "id AS flow_id", "IF(id < 2900, 'BENIGN', 'Bot') AS label"
    )
    repartitioned = flows.repartition(11).sortWithinPartitions(flows.flow_id.desc())
    assert_same_rows(
        DETERMINISTIC_OPERATIONS[operator](flows),
        DETERMINISTIC_OPERATIONS[operator](repartitioned),
    )


def test_train_split_has_stratified_folds_and_ten_percent_holdout(spark):
    labels = (
        ["BENIGN"] * 2003 + ["Aardvark"] * 13 + ["Bot"] * 251 + list(WEB_LABELS) * 7
    )
    flows = spark.createDataFrame(
        pd.DataFrame({"flow_id": range(len(labels)), "label": labels})
    )
    split = sampling.split_flows(flows).toPandas()
    assert (
        split.query("subset == 'test'")[["fold_no", "held_aside"]].isna().all(axis=None)
    )
    train = split.query("subset == 'train'").astype({"held_aside": bool})
    for stratum in (train.label, train.label.str[:3], train.label == "BENIGN"):
        assert np.ptp(pd.crosstab(stratum, train.fold_no).to_numpy(), axis=1).max() <= 1
    for stratum in (train.label, train.fold_no):
        holdout_flags = train.held_aside.groupby(stratum)
        assert ((holdout_flags.sum() - holdout_flags.size() / 10).abs() <= 2).all()


def test_sample_size_is_exact_for_large_groups(spark):
    flows = spark.range(60_000).selectExpr(
        "id AS flow_id", "least(id DIV 7, 2) AS kind"
    )
    sampled = sampling.draw_per_group(flows, ["kind"], 1500, "test").toPandas()
    assert sampled.groupby("kind").flow_id.nunique().tolist() == [7, 7, 1500]
