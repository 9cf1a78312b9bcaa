"""The operators with production settings, applied to the tables in a data directory.

The tables are `documents`, `labels` and `embeddings`. Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.errors import LauterError
from lauter.llm.interpolation import score_documents
from lauter.llm.language import LanguageProfiles
from lauter.llm.near_duplicates import find_near_duplicate_groups
from lauter.llm.neighbours import find_nearest_neighbours
from lauter.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from lauter.llm.perplexity_filter import evaluate_perplexity
from lauter.llm.pieces import encode_pieces
from lauter.llm.quality_rules import QualityRules
from lauter.llm.repeats import remove_repeated_spans
from lauter.llm.token_files import read_token_files, write_token_files
from lauter.llm.tokenizing import Tokenizer
from lauter.queries.inputs import read_documents, read_input
from lauter.workspace import new_folder

SEQUENCE_TOKENS = 2048


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    tokenizer = Tokenizer.from_file(
        _resolve_model_path(tokenizer_dir, "word_bpe_49k.json"), end_id=2
    )
    output_dir = new_folder(spark, "token-files")
    write_token_files(_load_documents(spark, data_dir), output_dir, tokenizer)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted without the 25% `held_out` fold."""
    documents = _load_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = LanguageProfiles.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, searching the full table."""
    vectors = read_input(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's perplexity against that of trusted documents in the same language."""
    return evaluate_perplexity(
        _load_documents(spark, data_dir), trusted_ids(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained without the 20% `held_out` fold."""
    return score_documents(
        _load_documents(spark, data_dir), training=_assign_fold(5) != 1
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the ids decode back to its text."""
    model_path = _resolve_model_path(tokenizer_dir, "piece_bpe_32k.model")
    return encode_pieces(_load_documents(spark, data_dir), model_path)


_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REMOVED_REPEATS_SQL = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents),
    places AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
        FROM places
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)),
    judged AS (
        SELECT *, size = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
                  AS repeats
        FROM windows),
    kept AS (
        SELECT * FROM judged
        QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
    SELECT doc_id, n_words, n_words - count(word) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
    GROUP BY doc_id, n_words"""


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20+ words; return word counts and a hash of each remaining text."""
    # Skipping single spaces avoids most replacements.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    return remove_repeated_spans(
        _load_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_plan(_load_documents(spark, data_dir), tokenizer_dir)


_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)),
            lambda n: array_to_string(words[n + 1:n + 5], ' '))) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS reached, b.doc_id AS onward FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
    paths AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, onward FROM paths JOIN links USING (reached))
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
    FROM paths JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(_load_documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    documents = _load_documents(spark, data_dir)
    return QualityRules.fit(documents, trusted_ids(spark, data_dir)).judge(documents)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of every document labelled as high quality and not as toxic."""
    labels = read_input(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces of `documents`, each with a checksum instead of its token ids."""
    pieces = _tokenize_into_pieces(documents, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_packed_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequences described by `build_packing_plan`, with their token ids."""
    return assemble_sequences(
        pack_pieces(_tokenize_into_pieces(documents, tokenizer_dir), SEQUENCE_TOKENS)
    )


def _tokenize_into_pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = Tokenizer.from_file(
        _resolve_model_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=0
    )
    return split_into_pieces(documents, tokenizer, SEQUENCE_TOKENS)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "documents")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _resolve_model_path(tokenizer_dir: str | None, filename: str) -> Path:
    if not (model_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise LauterError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(model_dir, filename)
