"""Bot scores: out-of-fold quality on the known labels."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.plans import bots
from tessera.sources.tables import GRAPH_EDGES, GRAPH_NODES


def test_out_of_fold_auc(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = bots.bot_account_classifier(spark, data_dir)
    nodes = spark.read.parquet(f"{data_dir}/graph_nodes.parquet").dropDuplicates(["node_id"])
    persons = nodes.filter(F.col("label") == "Person")
    assert scores.count() == persons.count()
    assert scores.select("node_id").distinct().count() == persons.count()
    rows = scores.join(persons.select("node_id", "is_bot"), "node_id").collect()
    for r in rows:
        assert 0.0 <= r["score"] <= 1.0
        assert r["labelled"] == (r["is_bot"] is not None)
    labelled = (scores.filter("labelled")
                .join(persons.select("node_id", F.col("is_bot").cast("double").alias("y")), "node_id"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(labelled)
    assert auc >= 0.8


def test_model_and_scores_are_written(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "bots")
    scores = bots.train_and_write(spark, data_dir, out)
    assert scores.count() > 0
    assert os.path.isdir(os.path.join(out, "model"))


def test_features_are_not_copied_to_every_machine(spark, capsys):
    # Two made-up accounts that follow each other.
    nodes = spark.createDataFrame(
        [(i, "Person", f"user{i}", None, datetime(2024, 1, i), None) for i in (1, 2)], GRAPH_NODES)
    rels = spark.createDataFrame(
        [(i, i, 3 - i, "FOLLOWS", 0.5, datetime(2024, 2, i)) for i in (1, 2)], GRAPH_EDGES)
    features = bots.person_features(nodes, rels)
    assert {r["node_id"]: r["mutual_share"] for r in features.collect()} == {1: 1.0, 2: 1.0}
    capsys.readouterr()
    features.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
