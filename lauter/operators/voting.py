"""A weighted-vote classifier, trained with aggregations and applied with joins.

The model is a table with one row per co-occurring feature and label. It supports high-cardinality
features such as cities or words: nothing is hashed to a fixed width, collected or broadcast.

A feature votes for a label with weight p * ln(1 + p / prior), where p is the label's smoothed
frequency among the examples with that feature. Uninformative features therefore get little weight
and, unlike in naive Bayes, a few noisy examples of a very rare label cannot outvote the majority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.counting import count_by, value_with_max_weight
from lauter.operators.joins import join_lookup
from lauter.workspace import ScratchDir

_ROWS_PER_TASK = 500_000


def fit_vote_weights(examples: DataFrame, item_features: DataFrame) -> DataFrame:
    """Compute the `vote` weight for each feature-label pair.

    `examples` has the `label` of each `item`; `item_features` has distinct (`item`, `feature`) rows.
    """
    example_count = examples.agg(F.count("*")).scalar()
    label_counts = count_by(examples, ["label"], "with_label")
    pair_counts = count_by(
        join_lookup(item_features, examples, ["item"]),
        ["feature", "label"],
        "with_both",
    )
    feature_counts = pair_counts.groupBy("feature").agg(
        F.sum("with_both").alias("with_feature")
    )
    smoothed_prob = F.col("with_both") / (F.col("with_feature") + 1)
    weight = smoothed_prob * F.log1p(
        smoothed_prob * example_count / F.col("with_label")
    )
    pair_stats = join_lookup(pair_counts, feature_counts, ["feature"])
    return join_lookup(pair_stats, label_counts, ["label"]).select(
        "feature", "label", weight.alias("vote")
    )


def predict_labels(item_features: DataFrame, vote_weights: DataFrame) -> DataFrame:
    """Return a `prediction` for each `item` with a known feature. Weights must be non-negative.

    Selects the label with the highest total weight, breaking ties by smallest label. Common features
    have small weights for nearly every label, so those are only summed where they could matter.
    """
    scratch = ScratchDir(item_features.sparkSession, "election")
    # Integer sums are order-independent, so near ties resolve deterministically.
    scaled_vote = F.struct(
        (F.col("vote") * 1e9).cast("bigint").alias("points"), "label"
    )
    sorted_votes = F.sort_array(F.collect_list(scaled_vote), asc=False).alias("ballot")
    feature_votes = scratch.keep(vote_weights.groupBy("feature").agg(sorted_votes))
    leading_labels = scratch.keep(_find_leading_labels(item_features, feature_votes))
    rescored = _tally_all_votes(
        leading_labels.filter(~F.col("is_certain")), item_features, feature_votes
    )
    return (
        leading_labels.filter("is_certain").select("item", "prediction").union(rescored)
    )


def _find_leading_labels(
    item_features: DataFrame, feature_votes: DataFrame
) -> DataFrame:
    """Find each item's leading label using only the top two votes of each of its features.

    Against any other label, it gains at least the margins of the features that rank it first and
    loses at most the top votes of the other features. `is_certain` means the gain exceeds the loss.
    """
    top_vote, second_vote = (F.get("ballot", index) for index in (0, 1))
    top_labels = feature_votes.select(
        "feature",
        top_vote["label"].alias("label"),
        top_vote["points"].alias("points"),
        (top_vote["points"] - F.coalesce(second_vote["points"], F.lit(0))).alias(
            "margin"
        ),
        F.size("ballot").alias("votes"),
    )
    return (
        _repartition_by_item(
            join_lookup(item_features, top_labels, ["feature"]), item_features.count()
        )
        .groupBy("item", "label")
        .agg(*(F.sum(name).alias(name) for name in ("points", "margin", "votes")))
        .withColumn("claim", F.col("points") + F.col("margin"))
        .groupBy("item")
        .agg(
            value_with_max_weight("label", "claim").alias("prediction"),
            (F.max("claim") > F.sum("points")).alias("is_certain"),
            F.sum("votes").alias("votes"),
        )
    )


def _tally_all_votes(
    items: DataFrame, item_features: DataFrame, feature_votes: DataFrame
) -> DataFrame:
    """Predict from all votes. Shuffles one row per item-feature pair, then explodes the votes."""
    vote_count = items.agg(F.sum("votes")).first()[0] or 0
    selected_features = join_lookup(
        item_features, items.select("item"), ["item"], "left_semi"
    )
    return (
        _repartition_by_item(
            join_lookup(selected_features, feature_votes, ["feature"]), vote_count
        )
        .select("item", F.inline("ballot"))
        .groupBy("item", "label")
        .agg(F.sum("points").alias("tally"))
        .groupBy("item")
        .agg(value_with_max_weight("label", "tally").alias("prediction"))
    )


def _repartition_by_item(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by `item` into enough partitions to aggregate `row_count` rows in memory.

    Spark sizes tasks by compressed bytes, a poor estimate for rows that are yet to be exploded.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, row_count // _ROWS_PER_TASK + 1), "item")
