"""Bot-account scoring from graph behaviour, with out-of-fold validation.

Features are per-person aggregates of the cleaned graph (follow counts and
reciprocity, likes and posts, interaction weights, timing of follows, account
age, handle shape).  A logistic regression (Spark ML) learns from the known
labels.  Every labelled account is scored by a model fitted on the other
folds, so its score never saw its own label; unlabelled accounts are scored by
a model fitted on all labels, which is the model that is saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.iterate import materialize
from tessera.plans.graph import follow_arcs, import_graph
from tessera.sources.tables import read_table

N_FOLDS = 5
FEATURES = ["log_following", "log_followers", "follow_ratio", "mutual_share", "log_likes",
            "log_posts", "log_liked", "mean_follow_weight", "follow_spread_h", "age_days",
            "name_digits", "name_len", "props_len"]


def person_features(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """One row of behaviour features per Person node (plus its label, if any)."""
    persons = nodes.filter(F.col("label") == "Person")
    arcs = follow_arcs(rels)
    following = arcs.groupBy(F.col("src").alias("node_id")).agg(F.count("*").alias("following"))
    followers = arcs.groupBy(F.col("dst").alias("node_id")).agg(F.count("*").alias("followers"))
    back = arcs.alias("y").hint("merge")
    mutual = (arcs.alias("x").join(back, (F.col("x.src") == F.col("y.dst"))
                                   & (F.col("x.dst") == F.col("y.src")))
              .groupBy(F.col("x.src").alias("node_id")).agg(F.count("*").alias("mutual")))
    follows = rels.filter(F.col("rel") == "FOLLOWS")
    follow_stats = follows.groupBy(F.col("src").alias("node_id")).agg(
        F.avg(F.coalesce("weight", F.lit(0.0))).alias("mean_follow_weight"),
        (F.stddev_pop(F.unix_seconds("created_at")) / 3600.0).alias("follow_spread_h"))
    likes = (rels.filter(F.col("rel") == "LIKES").groupBy(F.col("src").alias("node_id"))
             .agg(F.count("*").alias("likes")))
    posted = rels.filter(F.col("rel") == "POSTED").select(F.col("src").alias("node_id"),
                                                          F.col("dst").alias("post"))
    posts = posted.groupBy("node_id").agg(F.count("*").alias("posts"))
    liked = (rels.filter(F.col("rel") == "LIKES").select(F.col("dst").alias("post"))
             .join(posted.hint("merge"), "post").groupBy("node_id").agg(F.count("*").alias("liked")))
    newest = nodes.agg(F.max(F.unix_seconds("created_at"))).scalar()
    base = persons.select(
        "node_id", "is_bot",
        ((newest - F.unix_seconds("created_at")) / 86400.0).alias("age_days"),
        F.length(F.regexp_replace("name", r"[^0-9]", "")).cast("double").alias("name_digits"),
        F.length(F.trim("name")).cast("double").alias("name_len"),
        F.coalesce(F.length("props"), F.lit(0)).cast("double").alias("props_len"))
    f = base
    for part in (following, followers, mutual, follow_stats, likes, posts, liked):
        # One row per account each: sorted and merged, as copies on every machine outgrow memory.
        f = f.join(part.hint("merge"), "node_id", "left")
    f = f.na.fill(0)
    return f.select(
        "node_id", "is_bot",
        F.log1p("following").alias("log_following"), F.log1p("followers").alias("log_followers"),
        ((F.col("following") + 1) / (F.col("followers") + 1)).alias("follow_ratio"),
        (F.col("mutual") / F.greatest(F.col("following"), F.lit(1))).alias("mutual_share"),
        F.log1p("likes").alias("log_likes"), F.log1p("posts").alias("log_posts"),
        F.log1p("liked").alias("log_liked"),
        F.coalesce("mean_follow_weight", F.lit(0.0)).alias("mean_follow_weight"),
        F.coalesce("follow_spread_h", F.lit(0.0)).alias("follow_spread_h"),
        "age_days", "name_digits", "name_len", "props_len")


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def score_accounts(features: DataFrame, n_folds: int = N_FOLDS):
    """(scores, model): out-of-fold scores for labelled accounts, full-model scores otherwise."""
    data = materialize(features.withColumn("label", F.col("is_bot").cast("double"))
                       .withColumn("fold", F.pmod(F.xxhash64("node_id"), F.lit(n_folds))))
    labelled = data.filter(F.col("label").isNotNull())
    prob = vector_to_array("probability")[1]
    parts = []
    for fold in range(n_folds):
        model = _pipeline().fit(labelled.filter(F.col("fold") != fold))
        held_out = labelled.filter(F.col("fold") == fold)
        parts.append(model.transform(held_out).select("node_id", prob.alias("score"),
                                                      F.lit(True).alias("labelled")))
    full = _pipeline().fit(labelled)
    parts.append(full.transform(data.filter(F.col("label").isNull()))
                 .select("node_id", prob.alias("score"), F.lit(False).alias("labelled")))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return scores, full


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, rels, _ = import_graph(read_table(spark, data_dir, "graph_nodes"),
                                  read_table(spark, data_dir, "graph_edges"))
    # Stored once: the features go through the relationships many times.
    rels = materialize(rels.select("src", "dst", "rel", "weight", "created_at"))
    return person_features(nodes, rels)


def bot_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _ = score_accounts(_inputs(spark, data_dir))
    return scores


def train_and_write(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit, save the model under ``out_dir/model`` and the scores under ``out_dir/scores``."""
    scores, model = score_accounts(_inputs(spark, data_dir))
    model.write().overwrite().save(f"{out_dir}/model")
    scores.write.mode("overwrite").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")
