"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparisons.

If a string is split into k + 1 segments, any string within k edits contains one of them unchanged,
near the same position (Li, Deng, Wang and Feng: "Pass-Join", VLDB 2011). Strings that share a
segment form a block. An oversized block, such as all names that end in "brewing company", is split
again on what remains of its strings after removing that segment, until every block is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.operators.joins import join_lookup
from lauter.workspace import ScratchDir


def find_similar_texts(
    texts: DataFrame, max_edits: int, comparisons_per_text: int = 384
) -> DataFrame:
    """Return all pairs of distinct texts in the same scope with edit distance at most `max_edits`.

    `texts` has distinct rows of `scope` and `text`; the result has `scope`, `text_a`, `text_b` and
    `edits`. A block is split while its members would average more than `comparisons_per_text`
    comparisons. This threshold only affects performance.
    """
    with ScratchDir(texts.sparkSession, "similar-blocks") as scratch:
        members = _build_candidate_blocks(
            texts, max_edits, comparisons_per_text, scratch
        )
        return ScratchDir(texts.sparkSession, "similar").keep(
            _compare_within_blocks(members, max_edits)
        )


def _build_candidate_blocks(
    texts: DataFrame, max_edits: int, comparisons_per_text: int, scratch: ScratchDir
) -> DataFrame:
    with_bigrams = scratch.keep(texts.withColumn("bigrams", _bigram_bitmask("text")))
    members = _block_by_length(with_bigrams, max_edits)
    final_blocks = []
    while True:
        oversized = scratch.keep(
            _find_oversized_blocks(members, max_edits, comparisons_per_text)
        )
        if oversized.isEmpty():
            break
        final_blocks.append(join_lookup(members, oversized, ["block"], "left_anti"))
        affix_lengths = scratch.keep(
            _get_common_affix_lengths(
                join_lookup(members, oversized, ["block"], "left_semi")
            )
        )
        members = scratch.keep(
            _block_by_segment(_strip_common_affixes(members, affix_lengths), max_edits)
        )
    return reduce(DataFrame.union, final_blocks, members)


def _bigram_bitmask(text_col: str) -> Column:
    """Hash the character bigrams of a string column into a 64-bit mask."""

    def set_bigram_bit(mask: Column, start: Column) -> Column:
        bit_index = F.hash(F.substr(text_col, start, F.lit(2))).bitwiseAND(63)
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.length(text_col) + 1),
        F.lit(0).cast("bigint"),
        set_bigram_bit,
    )


def _block_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Build the initial blocks: anchors of length `width`, and probes up to `max_edits` shorter.

    `rest` is the part of a text not yet known to be common to its block.
    """
    roles = [(True, 0), *((False, length_diff) for length_diff in range(max_edits + 1))]
    entries = (
        F.struct(
            F.lit(is_anchor).alias("is_anchor"),
            (F.length("text") + length_diff).alias("width"),
        )
        for is_anchor, length_diff in roles
    )
    members = texts.select(
        "*", F.col("text").alias("rest"), F.inline(F.array(*entries))
    )
    # Hash collisions are harmless: colliding blocks act as one larger block.
    return members.withColumn("block", F.xxhash64("scope", "width"))


def _find_oversized_blocks(
    members: DataFrame, max_edits: int, comparisons_per_text: int
) -> DataFrame:
    # Splitting cannot prune any candidates once at most `max_edits` characters remain.
    block_sizes = (
        members.filter(F.col("width") > max_edits)
        .groupBy("block")
        .agg(
            F.count_if("is_anchor").cast("double").alias("anchors"),
            F.count("*").alias("size"),
        )
    )
    comparisons = F.col("anchors") * (F.col("size") - F.col("anchors"))
    return block_sizes.filter(
        comparisons > F.col("size") * comparisons_per_text
    ).select("block")


def _get_common_affix_lengths(members: DataFrame) -> DataFrame:
    """Return the common prefix (`head`) and suffix (`tail`) lengths of `rest` for each block."""

    def common_prefix_length(text: Column) -> Column:
        # A prefix shared by the minimum and maximum strings is shared by all strings between them.
        min_chars = F.split(F.min(text), "")
        max_chars = F.split(F.max(text), "")
        matches = F.array_append(
            F.zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b)), False
        )
        return F.least(
            F.array_position(matches, False).cast("int") - 1, F.min(F.length(text))
        )

    return members.groupBy("block").agg(
        common_prefix_length(F.col("rest")).alias("head"),
        common_prefix_length(F.reverse("rest")).alias("tail"),
        F.min(F.length("rest")).alias("shortest"),
    )


def _strip_common_affixes(members: DataFrame, affix_lengths: DataFrame) -> DataFrame:
    """Keep the blocks in `affix_lengths` and strip their common affixes, which cannot prune pairs."""
    remainder = F.col("rest")
    prefix_length = F.col("head")
    trim_length = F.least(prefix_length + F.col("tail"), "shortest")
    trimmed = join_lookup(members, affix_lengths, ["block"]).withColumns(
        {
            "rest": F.substr(
                remainder, prefix_length + 1, F.length(remainder) - trim_length
            ),
            "width": F.col("width") - trim_length,
        }
    )
    # Recompute the bitmask, since bits set by shared substrings would only hide differences.
    bigrams = F.when(remainder == F.col("text"), F.col("bigrams")).otherwise(
        _bigram_bitmask("rest")
    )
    return trimmed.withColumn("bigrams", bigrams)


def _block_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one sub-block per segment that it may share with a match.

    Segment i only needs to be matched with at most i edits before it and `max_edits` - i after it,
    which bounds how far the segment can be shifted in a probe.
    """
    segment_count = max_edits + 1
    segment_shifts = (
        F.struct(F.lit(index).alias("index"), F.lit(shift).alias("shift"))
        for index in range(segment_count)
        for shift in range(-index, index + 1)
    )
    index = F.col("index")
    shift = F.col("shift")
    width = F.col("width")
    remainder = F.col("rest")
    length_diff = width - F.length(remainder)
    start = (index * width / segment_count).cast("int") + shift
    end = ((index + 1) * width / segment_count).cast("int") + shift
    is_valid_shift = F.when(F.col("is_anchor"), shift == 0).otherwise(
        (F.abs(length_diff + shift) <= max_edits - index)
        & (start >= 0)
        & (end <= F.length(remainder))
    )
    return (
        members.select("*", F.inline(F.array(*segment_shifts)))
        .filter(is_valid_shift)
        .select(
            "scope",
            "text",
            "bigrams",
            F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias(
                "rest"
            ),
            "is_anchor",
            (width - (end - start)).alias("width"),
            F.xxhash64(
                "block", index, F.substr(remainder, start + 1, end - start)
            ).alias("block"),
        )
    )


def _compare_within_blocks(members: DataFrame, max_edits: int) -> DataFrame:
    def select_join_side(is_anchor: bool, suffix: str) -> DataFrame:
        suffixed_cols = (
            F.col(name).alias(f"{name}_{suffix}") for name in ("text", "bigrams")
        )
        return members.filter(F.col("is_anchor") == is_anchor).select(
            "block", "scope", *suffixed_cols
        )

    # An edit removes at most two bigrams and adds at most two, which prunes most pairs cheaply.
    is_candidate = (
        F.bit_count(F.col("bigrams_a").bitwiseXOR(F.col("bigrams_b"))) <= 4 * max_edits
    )
    # Equal-length texts join as both (a, b) and (b, a); keep only one ordering.
    is_canonical_order = (F.col("text_b") < F.col("text_a")) | (
        F.length("text_b") < F.length("text_a")
    )
    edit_distance = F.levenshtein("text_a", "text_b", max_edits)
    return (
        select_join_side(True, "a")
        .join(select_join_side(False, "b"), ["block", "scope"])
        .filter(is_candidate & is_canonical_order & (edit_distance > 0))
        .select("scope", "text_a", "text_b", edit_distance.alias("edits"))
        .distinct()
    )
