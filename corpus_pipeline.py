"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`
and `labels` tables, and processes the previous stage's output. All stages except the last return
only the columns of `documents`. Every stage drops rows with a null `doc_id`. Nulls in `lang`,
`source` and `n_chars` pass through, and empty input produces empty output.

`run` returns the packing plan. `build`, which also backs the command line, writes the cleaned
texts and the token sequences, and can resume an interrupted run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.errors import LauterError
from lauter.llm.near_duplicates import drop_near_duplicates
from lauter.llm.perplexity_filter import evaluate_perplexity
from lauter.llm.quality_rules import QualityRules
from lauter.llm.queries import build_packed_sequences, build_packing_plan, trusted_ids
from lauter.llm.repeats import remove_repeated_spans
from lauter.queries.inputs import read_documents
from lauter.session import build_session
from lauter.sources import filesystem
from lauter.workspace import ScratchDir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers relative to the trusted documents.

    Duplicates are kept or dropped together.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return QualityRules.fit(docs, trusted_ids(spark, sf_dir)).keep(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts whose perplexity exceeds the threshold for their language.

    Rows with the same `doc_id` are kept or dropped together.
    """
    kept_ids = (
        evaluate_perplexity(docs, trusted_ids(spark, sf_dir))
        .filter("kept")
        .select("doc_id")
    )
    return docs.select(DOCUMENT_COLUMNS).join(kept_ids, "doc_id", "left_semi")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of the first document in each near-duplicate cluster.

    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans and recompute `n_chars` for changed rows. A text may become empty."""
    deduped = remove_repeated_spans(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to 2,048-token sequences.

    A null or empty text contributes only its end token.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materialising each result as Parquet for the next stage."""
    scratch = ScratchDir(spark, "corpus")
    docs = read_documents(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result under `output` and return the paths, keyed by stage name.

    The last stage is "sequences", with columns `sequence_id`, the token `ids` as little-endian
    unsigned 32-bit integers, and the `doc_ids` and `offsets` within the sequence.

    Each stage writes to a new directory and records its path in a completion marker. A rerun skips
    stages that have a marker, so an interruption loses at most one stage and nothing is
    overwritten. The input must not change between attempts, and an `output` started from a
    different input is rejected.
    """
    docs = read_documents(spark, sf_dir, "documents")
    paths = {}
    _claim_output_dir(spark, output, filesystem.address(spark, sf_dir))
    for name, stage in [*STAGES[:-1], ("sequences", _assemble_sequences)]:
        marker_path = f"{output}/_receipts/{name}"
        if not filesystem.read_marker(spark, marker_path):
            stage_path = ScratchDir(spark, name, parent=output).store(
                stage(spark, docs, sf_dir)
            )
            filesystem.write_marker(
                spark, marker_path, stage_path.removeprefix(f"{output}/")
            )
        paths[name] = f"{output}/{filesystem.read_marker(spark, marker_path)}"
        docs = spark.read.parquet(paths[name])
    return paths


def _assemble_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return build_packed_sequences(docs)


def _claim_output_dir(spark: SparkSession, output: str, source: str) -> None:
    marker_path = f"{output}/_receipts/source"
    if not (previous_source := filesystem.read_marker(spark, marker_path)):
        filesystem.write_marker(spark, marker_path, source)
    elif previous_source != source:
        raise LauterError(
            f"{output} was begun from {previous_source}; choose a new folder"
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; give it again to resume"
    )
    args, spark = parser.parse_args(), build_session()
    for name, path in build(spark, args.tables, args.output).items():
        print(f"{name}\t{spark.read.parquet(path).count()} rows\t{path}")


if __name__ == "__main__":
    main()
