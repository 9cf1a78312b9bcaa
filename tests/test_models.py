import random
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauter.errors import ConvergenceError
from lauter.models import duplicates
from lauter.models.duplicates import resolve_duplicates, score_pairs
from lauter.models.holdout import is_held_out
from lauter.models.labels import predict_countries, predict_types
from lauter.models.regions import cluster_regions
from lauter.operators import voting
from lauter.operators.kmeans import k_means
from lauter.operators.voting import predict_labels, fit_vote_weights
from lauter.queries import models
from lauter.queries.inputs import read_input
from tests.helpers import (
    PAIR_SCHEMA,
    make_df,
    make_listing,
    collect_rows,
    make_silver_df,
    stage_metrics,
)


@pytest.fixture(scope="module")
def silver(spark, sample_dir):
    return read_input(spark, sample_dir, "silver_listings")


def held_out_results(predictions):
    """Validate the holdout split and return the actual and predicted label of each held-out ID."""
    rows = predictions.collect()
    held_out = [
        (actual, predicted) for _, actual, in_holdout, predicted in rows if in_holdout
    ]
    assert len({row[0] for row in rows}) == len(rows)
    assert {row[3] for row in rows} <= {row[1] for row in rows if not row.held_out} - {
        None
    }
    assert all(actual is not None for actual, _ in held_out)
    assert 0.15 <= len(held_out) / sum(row[1] is not None for row in rows) <= 0.25
    return held_out


def test_type_model_beats_majority_class_baseline(spark, sample_dir):
    results = held_out_results(models.brewery_type_model(spark, sample_dir))
    baseline = max(Counter(actual for actual, _ in results).values()) / len(results)
    assert mean(actual == predicted for actual, predicted in results) >= baseline + 0.25


def test_country_model_meets_accuracy_threshold(spark, sample_dir):
    results = held_out_results(models.missing_country_model(spark, sample_dir))
    assert mean(actual == predicted for actual, predicted in results) >= 0.93


def test_models_learn_clear_patterns_despite_invalid_rows(spark):
    profiles = [
        ("Mill Kitchen", "brewpub", "007", 179.5),
        ("Tiny Cask", " NANO", "楠岚洲", -179.5),
    ]
    rows = []
    for i in range(200):
        name, brewery_type, country, longitude = profiles[i % 2]
        location = (
            {"longitude": longitude, "latitude": 5.5}
            if i % 3
            else {"city": f"{name}ton"}
        )
        labels = {"brewery_type": brewery_type, "country": country} if i >= 2 else {}
        rows.append(make_listing(f"id{i}", name=f"{i} {name}", **location, **labels))
    rows += [
        make_listing("id7", name="🍺\n", longitude=float("nan"), latitude=999.0)
    ] * 100
    rows += [
        make_listing("", name="Mill Kitchen", brewery_type="wrong", country="wrong")
    ] * 100
    listings = make_silver_df(spark, rows)
    expected = {
        predict_types: ["brewpub", "nano"],
        predict_countries: ["007", "楠岚洲"],
    }
    for predict, labels in expected.items():
        predictions = predict(listings)
        assert all(
            actual == predicted for actual, predicted in held_out_results(predictions)
        )
        assert (
            sorted(row[3] for row in predictions.collect() if row[1] is None) == labels
        )


@pytest.mark.parametrize(
    "predict, label", [(predict_types, "brewery_type"), (predict_countries, "country")]
)
def test_predictions_ignore_held_out_labels_and_duplicate_rows(silver, predict, label):
    holdout_mask = is_held_out("id_brewery") & (F.trim(label) != "")
    masked_df = silver.withColumn(
        label, F.when(holdout_mask, "secret").otherwise(F.col(label))
    )
    duplicated_df = masked_df.union(
        masked_df.filter("city = 'Port Velmarrow'")
    ).repartition(3)
    before, after = (
        {row[0]: row[2:] for row in predict(df).collect()}
        for df in (silver, duplicated_df)
    )
    assert before == after


def test_id_without_features_falls_back_to_majority_label_or_null(spark):
    unlabelled = make_listing("blank")
    labelled = [
        make_listing(f"id{n}", country="B" if n % 4 else "A", city="x")
        for n in range(40)
    ]
    assert ("blank", None, False, "B") in collect_rows(
        predict_countries(make_silver_df(spark, [unlabelled, *labelled]))
    )
    untrained_df = predict_countries(
        make_silver_df(spark, [unlabelled, make_listing("", country="A")])
    )
    assert collect_rows(untrained_df) == {("blank", None, False, None): 1}


def test_votes_include_all_rows_per_id_and_rare_labels(spark):
    rows = [make_listing(f"a{n}", country="A", city="ashby") for n in range(30)]
    rows += [make_listing(f"b{n}", country="B", city="brill") for n in range(10)]
    rows += [
        make_listing("split", city="brill"),
        make_listing("split", city="new", state_province="new"),
    ]
    assert ("split", None, False, "B") in collect_rows(
        predict_countries(make_silver_df(spark, rows))
    )

    examples = spark.range(100).selectExpr(
        "id AS item", "if(id = 0, 'rare', 'usual') AS label"
    )
    votes = fit_vote_weights(
        examples, spark.range(100).selectExpr("id AS item", "1 AS feature")
    )
    assert collect_rows(votes.filter("vote > 0"), "label") == {
        ("rare",): 1,
        ("usual",): 1,
    }


def test_predicts_highest_vote_total_and_breaks_ties_by_smallest_label(spark):
    rng = random.Random(3)
    vote_weights = [
        {
            label: rng.choice([0.0, 0.25, 0.5, 0.75, 3.0])
            for label in rng.sample("abcd", size)
        }
        for size in [1, 2, 3, 4] * 10
    ]
    items = [
        rng.sample(range(len(vote_weights)), rng.randint(1, 5)) for _ in range(1000)
    ]
    item_features = [
        (item, feature) for item, features in enumerate(items) for feature in features
    ]
    votes = [
        (feature, *vote)
        for feature, weights in enumerate(vote_weights)
        for vote in weights.items()
    ]

    def expected_label(features):
        totals = Counter()
        for feature in features:
            totals.update(vote_weights[feature])
        return min(totals, key=lambda label: (-totals[label], label))

    predictions = predict_labels(
        spark.createDataFrame([*item_features, (-1, -1)], "item int, feature int"),
        spark.createDataFrame(votes, "feature int, label string, vote double"),
    )
    assert sorted(predictions.collect()) == list(enumerate(map(expected_label, items)))


def test_many_low_weight_labels_do_not_inflate_shuffle(spark):
    item_features = spark.range(6000).selectExpr(
        "id DIV 3 AS item", "id % 3 AS feature"
    )
    votes = spark.range(300).selectExpr(
        "id % 3 AS feature", "id DIV 3 AS label", "if(id DIV 3 = 7, 1d, 0.001d) AS vote"
    )

    def run_prediction():
        assert collect_rows(predict_labels(item_features, votes), "prediction") == {
            (7,): 2000
        }

    assert (
        0
        < sum(
            stage.shuffleWriteRecords()
            for stage in stage_metrics(spark, run_prediction)
        )
        < 4 * 6000
    )


def test_task_size_stays_bounded_as_vote_count_grows(spark, monkeypatch):
    monkeypatch.setattr(voting, "_ROWS_PER_TASK", 5000, raising=False)
    votes = spark.range(50).selectExpr("0 AS feature", "id AS label", "1d AS vote")
    for num_items in (1000, 4000):
        predictions = predict_labels(
            spark.range(num_items).selectExpr("id AS item", "0 AS feature"), votes
        )
        partition_sizes = collect_rows(
            predictions.select("prediction", F.spark_partition_id())
        )
        assert {prediction for prediction, _ in partition_sizes} == {0}
        assert sum(partition_sizes.values()) == num_items
        assert max(partition_sizes.values()) * 50 <= 2 * 5000


def test_k_means_raises_when_not_converged(spark):
    points = spark.range(2000).selectExpr("pow(id / 2000, 3) AS x")
    with pytest.raises(ConvergenceError):
        k_means(points, ["x"], 3, tolerance=1e-5, max_iterations=1)


def test_duplicates_are_recognised_in_held_out_pairs(spark, sample_dir):
    scored = models.duplicate_match_model(spark, sample_dir).collect()
    held_out = [row for row in scored if row.held_out]
    assert len(scored) == read_input(spark, sample_dir, "reviewed_pairs").count()
    assert all(
        0 <= row.score <= 1 if row.scorable else row.score is None for row in scored
    )
    assert len(held_out) >= 50
    assert mean((row.score >= 0.5) == row.is_same for row in held_out) >= 0.85


def test_scores_ignore_id_order_and_held_out_labels(spark, sample_dir, silver):
    pairs = read_input(spark, sample_dir, "reviewed_pairs")
    before = sorted(score_pairs(pairs, silver).collect())
    holdout_mask = F.col("pair_id").isin(
        [row.pair_id for row in before if row.held_out]
    )
    swapped = {
        "id_a": F.col("id_b"),
        "id_b": F.col("id_a"),
        "is_same": F.col("is_same") != holdout_mask,
    }
    after = sorted(score_pairs(pairs.withColumns(swapped), silver).collect())
    assert [row.held_out for row in after] == [row.held_out for row in before]
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-6
    )


@pytest.mark.parametrize("label, score", [(None, None), (True, 1.0), (False, 0.0)])
def test_scores_with_fewer_than_two_training_classes(spark, label, score):
    listings = make_silver_df(spark, [make_listing(id) for id in "abcdef"])
    rows = [
        {"pair_id": pair_id, "id_a": "a", "id_b": other_id, "is_same": label}
        for pair_id, other_id in enumerate("bcdefz")
    ]
    scored = score_pairs(make_df(spark, rows, PAIR_SCHEMA), listings)
    assert collect_rows(scored, "scorable", "score") == {
        (True, score): 5,
        (False, None): 1,
    }


def test_edge_case_listings_get_valid_scores(spark, odd_dir):
    scored = models.duplicate_match_model(spark, odd_dir).collect()
    assert all(
        0 <= row.score <= 1 if row.scorable else row.score is None for row in scored
    )
    assert {row.scorable for row in scored} == {True, False}


def test_resolve_duplicates_prefers_manual_reviews_over_model_scores(
    spark, monkeypatch
):
    rows, pairs = [], []
    for n in range(30):
        contact = {
            "city": f"Town {n}",
            "address_1": f"{n} Mill Road",
            "phone": f"555010{n:02}",
        }
        other_contact = {
            **contact,
            "address_1": f"9{n} Quay Lane",
            "phone": f"555020{n:02}",
        }
        rows += [make_listing(f"a{n}", name="Alder Ales", **contact)]
        rows += [make_listing(f"b{n}", name="Alder Ale", **contact)]
        rows += [make_listing(f"c{n}", name="Elder Ales", **other_contact)]
        if n < 20:
            pairs += [{"id_a": f"a{n}", "id_b": f"b{n}", "is_same": n != 0}]
            pairs += [{"id_a": f"c{n}", "id_b": f"a{n}", "is_same": False}]
    copies = [{**rows[-3], "id_brewery": f"copy{n}"} for n in range(5000)]

    def score_with_size_check(candidate_pairs, listings):
        assert candidate_pairs.count() < 200
        return score_pairs(candidate_pairs, listings)

    monkeypatch.setattr(duplicates, "score_pairs", score_with_size_check)
    rows += copies
    groups = resolve_duplicates(
        make_df(spark, pairs, PAIR_SCHEMA), make_silver_df(spark, rows)
    )
    merged = {
        row.id_brewery: row.group_id for row in groups.collect() if row.group_size > 1
    }
    expected = {f"{prefix}{n}": f"a{n}" for n in range(1, 30) for prefix in "ab"}
    assert merged == expected | {copy["id_brewery"]: "a29" for copy in copies}


def unexplained_variance_ratio(regions):
    """Assert the regions are a k-means solution and return within-cluster over total variance."""
    table = np.array(regions.collect())
    lon, lat = np.radians(table[:, :2]).T
    points = np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    region_ids = table[:, 2].astype(int)
    centroids = np.unique(table[:, 2:], axis=0)
    assert list(centroids[:, 0]) == list(range(min(12, len(points))))
    distances = np.linalg.norm(points[:, None] - centroids[:, 1:], axis=2)
    assigned_distances = distances[np.arange(len(points)), region_ids]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    for region_id, centroid in enumerate(centroids[:, 1:]):
        assert (
            np.linalg.norm(points[region_ids == region_id].mean(axis=0) - centroid)
            <= 0.01
        )
    return (assigned_distances**2).sum() / max(
        ((points - points.mean(axis=0)) ** 2).sum(), 1e-30
    )


def test_regions_are_compact_and_deterministic(spark, sample_dir, silver):
    regions = models.service_regions(spark, sample_dir)
    assert unexplained_variance_ratio(regions) <= 0.1
    assert collect_rows(
        cluster_regions(silver.union(silver).repartition(7))
    ) == collect_rows(regions)


@pytest.mark.parametrize(
    "positions",
    [
        [(10.0, 50.0)],
        [(10.0, 50.0), (10.000001, 50.0), (180.0, 5.0), (-180.0, 5.0)],
        [(10 + n / 1000, 50 + n % 7 / 1000) for n in range(40)] + [(-60.0, -30.0)],
    ],
)
def test_few_or_tightly_clustered_points_leave_no_empty_regions(spark, positions):
    rows = [make_listing("a", longitude=lon, latitude=lat) for lon, lat in positions]
    regions = cluster_regions(
        make_silver_df(spark, [*rows, *rows, make_listing("unplaced")])
    )
    assert sorted(collect_rows(regions, "longitude", "latitude").elements()) == sorted(
        positions
    )
    unexplained_variance_ratio(regions)
