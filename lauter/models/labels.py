"""Classifiers that predict a listing's missing brewery type or country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import is_valid_position
from lauter.functions.text import normalize_text
from lauter.models.holdout import is_held_out
from lauter.operators.counting import count_by, value_with_max_weight
from lauter.operators.voting import predict_labels, fit_vote_weights
from lauter.presets import LISTING_ID
from lauter.workspace import ScratchDir

_CELL_DEGREES = (1, 4)


def predict_types(silver: DataFrame) -> DataFrame:
    """Return `known_type`, `held_out` and `predicted_type` for each id.

    Features are the words in the name and which contact and location fields are populated.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    presence_flags = [
        F.col(name) != "" for name in ("address_1", "phone", "website_url")
    ]
    presence_feature = _hash_feature(
        "details", *presence_flags, F.col("longitude") != 0
    )
    features = F.array_append(
        F.transform(words, lambda word: _hash_feature("word", word)), presence_feature
    )
    predictions = _fit_predict(silver, normalize_text("brewery_type"), features)
    return predictions.toDF(LISTING_ID, "known_type", "held_out", "predicted_type")


def predict_countries(silver: DataFrame) -> DataFrame:
    """Return `known_country`, `held_out` and `predicted_country` for each id.

    Features are the state, city, postal code and the grid cells containing the coordinates.
    """
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    text_fields = {
        "state": normalize_text("state_province"),
        "city": normalize_text("city"),
        "postal code": F.substring_index("postal_code", "-", 1),
    }
    features = [
        F.when(text != "", _hash_feature(name, text))
        for name, text in text_fields.items()
    ]
    for size in _CELL_DEGREES:
        cell = _hash_feature(
            f"cell {size}", F.floor(longitude / size), F.floor(latitude / size)
        )
        features.append(F.when(is_valid_position(longitude, latitude), cell))
    predictions = _fit_predict(
        silver, F.col("country"), F.array_compact(F.array(*features))
    )
    return predictions.toDF(
        LISTING_ID, "known_country", "held_out", "predicted_country"
    )


def _hash_feature(namespace: str, *values: Column) -> Column:
    return F.xxhash64(F.lit(namespace), *values)


def _fit_predict(silver: DataFrame, label: Column, features: Column) -> DataFrame:
    """Train on the labelled ids that are not held out, and predict a label for every id.

    Each id is one example regardless of its row count, with the minimum label and the distinct
    features of its rows. Ids with no informative features fall back to the most frequent label.
    """
    feature_rows = silver.filter(F.col(LISTING_ID) != "").select(
        F.col(LISTING_ID).alias("item"),
        label.alias("label"),
        features.alias("features"),
    )
    scratch = ScratchDir(silver.sparkSession, "labels")
    item_labels = scratch.keep(
        feature_rows.groupBy("item")
        .agg(F.min(F.nullif(F.col("label"), F.lit(""))).alias("label"))
        .withColumn("held_out", F.col("label").isNotNull() & is_held_out("item"))
    )
    item_features = scratch.keep(
        feature_rows.select("item", F.explode("features").alias("feature")).distinct()
    )
    training = item_labels.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    majority_label = (
        count_by(training, ["label"], "ids")
        .agg(value_with_max_weight("label", "ids"))
        .scalar()
    )
    predictions = predict_labels(
        item_features, scratch.keep(fit_vote_weights(training, item_features))
    )
    return item_labels.join(predictions, "item", "left").select(
        "item", "label", "held_out", F.coalesce("prediction", majority_label)
    )
