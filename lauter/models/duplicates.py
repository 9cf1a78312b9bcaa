"""Entity resolution for brewery listings, trained on manually labelled pairs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import great_circle_km, is_valid_position
from lauter.functions.text import normalize_text, normalize_phone, normalize_url
from lauter.models.holdout import is_held_out
from lauter.operators.joins import join_lookup
from lauter.presets import LISTING_ID, LOCATION
from lauter.reports.matching import group_ids, similar_names
from lauter.reports.quality import best_row_per_id
from lauter.workspace import ScratchDir

_EXACT_MATCH_FIELDS = ("phone", "site", "city", "postal_code", "house_number", "type")
_FUZZY_MATCH_FIELDS = ("name", "address")
_PROXIMITY_SCALES_KM = (0.05, 1.0, 25.0)


def score_pairs(pairs: DataFrame, silver: DataFrame) -> DataFrame:
    """Add `scorable`, `held_out` and a match `score` to each (`id_a`, `id_b`) pair.

    Fits a logistic regression on the pairs that have an `is_same` label and are not held out.
    All features are symmetric, so the order of the two ids does not matter. The score is null if
    either id is no longer in `silver`.
    """
    paired_ids = _get_distinct_ids(pairs, "id_a", "id_b")
    profiles = _build_profiles(
        join_lookup(silver, paired_ids, [LISTING_ID], "left_semi")
    )
    joined = pairs
    for side in ("a", "b"):
        joined = join_lookup(
            joined, profiles.toDF(f"id_{side}", side), [f"id_{side}"], "left"
        )
    is_scorable = F.col("a").isNotNull() & F.col("b").isNotNull()
    in_holdout = is_held_out(F.least("id_a", "id_b"), F.greatest("id_a", "id_b"))
    pair_features = ScratchDir(silver.sparkSession, "pairs").keep(
        joined.select(
            *pairs.columns,
            is_scorable.alias("scorable"),
            (is_scorable & F.col("is_same").isNotNull() & in_holdout).alias("held_out"),
            _build_pair_features(F.col("a"), F.col("b")).alias("features"),
        )
    )
    training = pair_features.filter("scorable AND is_same IS NOT NULL AND NOT held_out")
    score = F.when(F.col("scorable"), _fit_match_scorer(training)).alias("score")
    return pair_features.select(*pairs.columns, "scorable", "held_out", score)


def resolve_duplicates(
    pairs: DataFrame, silver: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Cluster listings of the same brewery and return each id's `group_id` and `group_size`.

    Candidates are the given pairs plus all pairs with similar names in the same city. Manually
    labelled pairs are decided by majority vote, and the rest by model score. Exact duplicates are
    reduced to two representatives, so n copies of a listing require only one scored pair.
    """
    scratch = ScratchDir(silver.sparkSession, "suspects")
    exact_duplicates = scratch.keep(_find_exact_duplicates(silver, pairs))
    representatives = join_lookup(
        silver, exact_duplicates.select(LISTING_ID), [LISTING_ID], "left_anti"
    )
    candidate_pairs = pairs.select("id_a", "id_b", "is_same").unionByName(
        similar_names(representatives).drop("edits"), allowMissingColumns=True
    )
    min_id = F.least("id_a", "id_b")
    max_id = F.greatest("id_a", "id_b")
    majority_label = F.avg(F.col("is_same").cast("double")) > 0.5
    match_decisions = (
        score_pairs(scratch.keep(candidate_pairs), silver)
        .filter(F.col("scorable") & (min_id != ""))
        .groupBy(min_id.alias("source"), max_id.alias("target"))
        .agg(F.coalesce(majority_label, F.max("score") >= min_score).alias("same"))
    )
    edges = scratch.keep(match_decisions.filter("same").drop("same"))
    # Exact duplicates would have matched the same listings as their representative.
    matched_ids = _get_distinct_ids(edges, "source", "target").toDF("stand_in")
    return group_ids(
        silver,
        edges.union(
            join_lookup(exact_duplicates, matched_ids, ["stand_in"], "left_semi")
        ),
    )


def _get_distinct_ids(pairs: DataFrame, *id_columns: str) -> DataFrame:
    return pairs.select(F.explode(F.array(*id_columns)).alias(LISTING_ID)).distinct()


def _find_exact_duplicates(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Map ids with identical names, locations and profile to a representative id (`stand_in`).

    Excludes ids that appear in `pairs`, and the lowest and highest id of each duplicate group.
    """
    listings = silver.filter(F.col(LISTING_ID) != "")
    listings = join_lookup(
        listings, _get_distinct_ids(pairs, "id_a", "id_b"), [LISTING_ID], "left_anti"
    )
    name_hashes = listings.select(
        LISTING_ID, F.xxhash64(*LOCATION, normalize_text("name")).alias("name")
    )
    name_hashes = (
        name_hashes.distinct().groupBy(LISTING_ID).agg(F.bit_xor("name").alias("names"))
    )
    profiles = (
        _build_profiles(listings)
        .toDF(LISTING_ID, "profile")
        .join(name_hashes, LISTING_ID)
    )
    fingerprint = F.sha2(F.to_json(F.struct("profile", "names")), 256).alias("likeness")
    fingerprints = profiles.select(LISTING_ID, fingerprint)
    representatives = fingerprints.groupBy("likeness").agg(
        F.min(LISTING_ID).alias("stand_in"), F.max(LISTING_ID).alias("last")
    )
    is_redundant = ~F.col(LISTING_ID).isin(F.col("stand_in"), F.col("last"))
    return (
        join_lookup(fingerprints, representatives, ["likeness"])
        .filter(is_redundant)
        .select(LISTING_ID, "stand_in")
    )


def _fit_match_scorer(training: DataFrame) -> Column:
    """Return the fitted model as an expression on `features`; constant unless both labels occur."""
    label = F.col("is_same").cast("double").alias("label")
    examples = training.select(array_to_vector("features").alias("features"), label)
    positive_rate = examples.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return F.lit(positive_rate).cast("double")
    model = LogisticRegression(regParam=0.005, maxIter=50, tol=1e-4).fit(examples)
    terms = F.zip_with(
        "features", F.lit(model.coefficients.toArray()), lambda x, w: x * w
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, x: acc + x)
    return 1 / (1 + F.exp(-margin))


def _build_profiles(silver: DataFrame) -> DataFrame:
    """Build a struct of comparison fields from each id's best row. Missing values are null."""
    text_fields = {
        "name": normalize_text("name"),
        "address": normalize_text("address_1"),
        "house_number": F.regexp_extract("address_1", "[0-9]+", 0),
        "city": normalize_text("city"),
        "postal_code": F.substring_index("postal_code", "-", 1),
        "type": normalize_text("brewery_type"),
    }
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    profile = F.struct(
        *(F.nullif(text, F.lit("")).alias(name) for name, text in text_fields.items()),
        normalize_phone("phone").alias("phone"),
        normalize_url("website_url").alias("site"),
        F.array_distinct(F.split(normalize_text("name"), " +")).alias("words"),
        F.when(
            is_valid_position(longitude, latitude), F.array(longitude, latitude)
        ).alias("position"),
    )
    return best_row_per_id(silver).select(LISTING_ID, profile)


def _build_pair_features(a: Column, b: Column) -> Column:
    """Build similarity and dissimilarity features per field. Both are 0 if a value is missing."""
    similarities = [(a[name] == b[name]).cast("double") for name in _EXACT_MATCH_FIELDS]
    for name in _FUZZY_MATCH_FIELDS:
        max_length = F.greatest(F.length(a[name]), F.length(b[name]))
        similarities.append(1 - F.levenshtein(a[name], b[name]) / max_length)
    word_overlap = F.array_size(F.array_intersect(a["words"], b["words"]))
    similarities.append(
        word_overlap / F.least(F.array_size(a["words"]), F.array_size(b["words"]))
    )
    position_a = a["position"]
    position_b = b["position"]
    distance_km = great_circle_km(
        position_a[0], position_a[1], position_b[0], position_b[1]
    )
    similarities += [F.exp(-distance_km / scale) for scale in _PROXIMITY_SCALES_KM]
    return F.array(
        *(F.coalesce(x, F.lit(0.0)) for sim in similarities for x in (sim, 1 - sim))
    )
