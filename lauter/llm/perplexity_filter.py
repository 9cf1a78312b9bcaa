"""Filter documents by comparing their perplexity with that of trusted text in the same language."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm.corpus import sample_ids, texts
from lauter.llm.kneser_ney import KneserNeyModel
from lauter.operators.joins import join_lookup
from lauter.workspace import ScratchDir

# Minimum number of documents for the median to be robust to a single outlier.
_MIN_FOR_MEDIAN = 3


@dataclass(frozen=True)
class PerplexityFilter:
    """A language model trained on trusted text, with a maximum perplexity `threshold` per `lang`."""

    model: KneserNeyModel
    thresholds: DataFrame

    @classmethod
    def fit_and_judge(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        max_training: int = 4000,
        order: int = 3,
        quantile: float = 0.99,
        margin: float = 1.5,
        min_calibration: int = 20,
    ) -> tuple[PerplexityFilter, DataFrame]:
        """Return a fitted filter and its `judge` results for `documents`, reusing the fit's scores.

        `trusted_ids` is split by hash into a training half and a held-out half. A Kneser-Ney model
        is trained on at most `max_training` training documents and then scores every document. Each
        language's threshold is `margin` times the `quantile` of its held-out perplexities. There is
        no fixed drop rate, so a clean corpus loses almost nothing.

        Fewer than `min_calibration` held-out documents may underestimate the quantile, so the
        quantile of the language's inliers is used if it is higher. An inlier has a perplexity of at
        most `margin` times the median, or at most the quantile of any language with enough held-out
        documents. The median comes from the trusted documents, so low-quality text cannot skew it.
        With fewer than three of them, it falls back to the median of all deduplicated non-training
        documents, most of which must be clean.

        If there are no trusted documents, every document has perplexity 1 and is kept.
        """
        corpus = texts(documents)
        scratch = ScratchDir(documents.sparkSession, "perplexity")
        trusted_ids = trusted_ids.select(
            F.col("doc_id").cast("long").alias("doc_id")
        ).distinct()
        in_train_split = F.pmod(F.hash("doc_id"), 2) == 0
        train_ids = scratch.keep(
            sample_ids(corpus, trusted_ids.filter(in_train_split), max_training)
        )
        # Duplicates would skew the counts of counts used to estimate the discounts.
        training = corpus.join(
            F.broadcast(train_ids), "doc_id", "left_semi"
        ).dropDuplicates(["text"])
        model = KneserNeyModel.fit(training, order)

        held_out_ids = trusted_ids.filter(~in_train_split).withColumn(
            "calibrates", F.lit(True)
        )
        scores = scratch.keep(
            _score_with_language(documents, model).join(held_out_ids, "doc_id", "left")
        )
        non_training_scores = scores.join(F.broadcast(train_ids), "doc_id", "left_anti")
        thresholds = _calibrate_thresholds(
            non_training_scores, quantile, margin, min_calibration, scratch
        )
        fitted_filter = cls(model, scratch.keep(thresholds))
        return fitted_filter, fitted_filter._verdicts(scores)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PerplexityFilter:
        return cls(
            KneserNeyModel.load(spark, path), spark.read.parquet(f"{path}/thresholds")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the thresholds and the model to a new directory, for later jobs to `load`."""
        self.thresholds.write.parquet(f"{path}/thresholds")
        self.model.save(spark, path)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return `lang`, `n_tokens`, `perplexity`, `threshold` and `kept` for each `doc_id`.

        A null `lang` is treated as a separate language. A language that was absent during fitting,
        or present only in the training set, has a null threshold and its documents are kept. The
        threshold is inclusive. Rows that share an id are scored together under their minimum `lang`.
        A null or empty text is scored as its end token, and long texts are not truncated. Rows with
        a null id and extra columns are ignored. Empty input returns an empty result.
        """
        return self._verdicts(_score_with_language(documents, self.model))

    def _verdicts(self, scores: DataFrame) -> DataFrame:
        is_kept = F.col("threshold").isNull() | (
            F.col("perplexity") <= F.col("threshold")
        )
        return join_lookup(scores, self.thresholds, ["lang"], "left").select(
            "doc_id",
            "lang",
            "n_tokens",
            "perplexity",
            "threshold",
            is_kept.alias("kept"),
        )


def evaluate_perplexity(
    documents: DataFrame, trusted_ids: DataFrame, **settings: float
) -> DataFrame:
    """Run `PerplexityFilter.fit_and_judge` and return only the results, discarding the filter."""
    return PerplexityFilter.fit_and_judge(documents, trusted_ids, **settings)[1]


def _score_with_language(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    languages = (
        texts(documents, "lang").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    )
    return model.score(documents).join(languages, "doc_id")


def _calibrate_thresholds(
    scores: DataFrame,
    quantile: float,
    margin: float,
    min_calibration: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Compute a `threshold` for each `lang` from the scores of non-training documents."""
    # An exact percentile stores a count per distinct value, so round to keep cardinality low.
    log_perplexity = F.round(F.log10("perplexity"), 3)
    trusted_score = F.when(F.col("calibrates"), log_perplexity)
    trusted_count = F.count("calibrates")
    lang_stats = scores.groupBy("lang").agg(
        (trusted_count < min_calibration).alias("rare"),
        F.percentile(trusted_score, quantile).alias("usual"),
    )
    lang_stats = scratch.keep(lang_stats)
    max_quantile = lang_stats.filter(~F.col("rare")).agg(F.max("usual")).first()[0]

    rare_lang_scores = join_lookup(scores, lang_stats.filter("rare"), ["lang"])
    rare_lang_scores = rare_lang_scores.select(
        "lang", "perplexity", "calibrates"
    ).distinct()
    median = F.when(
        trusted_count >= _MIN_FOR_MEDIAN, F.median(trusted_score)
    ).otherwise(F.median(log_perplexity))
    cutoff = F.greatest(median + math.log10(margin), F.lit(max_quantile))
    cutoffs = scratch.keep(rare_lang_scores.groupBy("lang").agg(cutoff.alias("limit")))
    inliers = join_lookup(rare_lang_scores, cutoffs, ["lang"]).filter(
        log_perplexity <= F.col("limit")
    )
    estimates = inliers.groupBy("lang").agg(
        F.percentile(log_perplexity, quantile).alias("estimate")
    )

    threshold = (margin * F.pow(10.0, F.greatest("usual", "estimate"))).alias(
        "threshold"
    )
    return join_lookup(lang_stats, estimates, ["lang"], "left").select(
        "lang", threshold
    )
