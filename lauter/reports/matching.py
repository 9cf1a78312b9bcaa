"""Entity resolution reports that match related listings with different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.text import normalize_text, normalize_phone, normalize_url
from lauter.operators.components import connected_components
from lauter.operators.counting import count_by
from lauter.operators.joins import join_lookup
from lauter.operators.similar import find_similar_texts
from lauter.presets import LISTING_ID, LOCATION
from lauter.workspace import ScratchDir

_IDS_PER_TILE = 500


def similar_names(silver: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find id pairs in the same city whose names are within `max_edits` edits, ignoring case.

    Distinct names are matched first, and only the matches are expanded to ids. This avoids
    generating candidate id pairs for names that do not match.
    """
    listings = silver.filter((F.col(LISTING_ID) != "") & (F.col("city") != "")).select(
        F.col(LISTING_ID).alias("id"),
        F.to_json(F.array(*LOCATION)).alias("scope"),
        normalize_text("name").alias("text"),
    )
    scratch = ScratchDir(silver.sparkSession, "names")
    id_names = scratch.keep(listings.filter(F.col("text") != "").distinct())
    name_counts = count_by(id_names, ["scope", "text"], "ids")
    shared_names = scratch.keep(name_counts.filter(F.col("ids") > 1))
    exact_matches = shared_names.select("scope", "text", "text", F.lit(0))
    matches = find_similar_texts(name_counts.drop("ids"), max_edits).union(
        exact_matches
    )
    return (
        _expand_to_ids(matches, id_names, shared_names)
        .filter(F.col("id_a") != F.col("id_b"))
        .groupBy(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
        )
        .agg(F.min("edits").alias("edits"))
    )


def _expand_to_ids(
    matches: DataFrame, id_names: DataFrame, shared_names: DataFrame
) -> DataFrame:
    """Expand each pair of matching names to all (`id_a`, `id_b`) pairs with those names.

    The join is salted to avoid skew: pairs for a name shared by many ids are spread across tasks.
    """
    right_keys = ["scope", "text_b"]
    name_counts = shared_names.toDF(*right_keys, "ids")
    num_salts = F.coalesce(F.ceil(F.col("ids") / _IDS_PER_TILE), F.lit(1))
    left = matches.join(id_names.toDF("id_a", "scope", "text_a"), ["scope", "text_a"])
    left = join_lookup(left, name_counts, right_keys, "left")
    right = join_lookup(
        id_names.toDF("id_b", *right_keys), name_counts, right_keys, "left"
    )
    replicated_left = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_right = right.withColumn("tile", F.pmod(F.xxhash64("id_b"), num_salts))
    return replicated_left.drop("ids").join(
        salted_right.drop("ids"), [*right_keys, "tile"]
    )


def linked_groups(silver: DataFrame) -> DataFrame:
    """Group ids that share a phone number or a website, directly or transitively.

    Ids that share a contact are each linked to the smallest of them, so the edge count grows
    linearly with the row count rather than quadratically.
    """
    listings = silver.filter(F.col(LISTING_ID) != "")
    # Website keys contain a dot and phone keys do not, so they cannot collide.
    contact_keys = F.array_compact(
        F.array(normalize_phone("phone"), normalize_url("website_url"))
    )
    contacts = ScratchDir(silver.sparkSession, "contacts").keep(
        listings.select(
            F.col(LISTING_ID).alias("node"), F.explode(contact_keys).alias("contact")
        )
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("node").alias("target"), F.max("node").alias("last"))
        .filter(F.col("target") != F.col("last"))
    )
    edges = join_lookup(contacts, shared_contacts, ["contact"]).select(
        F.col("node").alias("source"), "target"
    )
    return group_ids(silver, edges)


def group_ids(silver: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each id with its connected component's smallest id (`group_id`) and `group_size`."""
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = join_lookup(members, groups, ["component"])
    return (
        silver.select(F.col(LISTING_ID).alias("node"))
        .filter(F.col("node") != "")
        .distinct()
        .join(assignments, "node", "left")
        .select(
            F.col("node").alias(LISTING_ID),
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
