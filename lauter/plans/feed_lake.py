"""A daily refresh of multiple feeds, with per-feed failure isolation.

A `Lake` combines its feeds, so schema drift in one feed can go undetected. Here every layer keys
its rows by `feed_id`, and a daily run replaces only the feeds that reached that layer. Because the
feeds share tables, Bronze has a fixed schema across runs, with the mapped fields stored as strings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from lauter.errors import FailedFeedsError
from lauter.functions.json import to_canonical_text, parse_number
from lauter.functions.text import field, concat_matching_names
from lauter.operators.cleaning import clean_values, drop_duplicate_rows, select_rename
from lauter.operators.counting import count_by
from lauter.operators.joins import join_lookup
from lauter.operators.ordering import preview
from lauter.plans.landing import FEED_BUCKET, RECORD_KEY, feed_bucket, read_landing
from lauter.plans.refresh import PagedFeeds
from lauter.presets import LISTINGS
from lauter.sources.tables import Table
from lauter.spec import TableSpec
from lauter.workspace import ScratchDir

_FEED_KEY_COLUMNS = ["feed_id", FEED_BUCKET]


@dataclass(frozen=True)
class FeedLake:
    """Landing, Bronze, Silver and Gold layers for any number of feeds, under a persistent `root`."""

    spark: SparkSession
    root: str
    spec: TableSpec = LISTINGS
    max_attempts: int = 6

    def table(self, layer: str) -> Table:
        """Return the table for `layer`: 'bronze', 'silver' or 'gold'."""
        sort_keys = ["feed_id", *self.spec.group_keys] if layer == "gold" else []
        return Table(self.spark, f"{self.root}/{layer}", FEED_BUCKET, sort_keys)

    def runs(self, run_date: dt.date) -> Table:
        """Return the report for `run_date`, with each feed's `failed_layer` and cause, if any.

        For 'landing' failures, see `outcome`, `status` and `error_text`. For 'silver' failures,
        see `missing_fields`.
        """
        return Table(self.spark, f"{self.root}/reports/runs/{run_date}")

    def refresh(
        self, source: PagedFeeds, run_date: dt.date, show_bronze: bool = False
    ) -> DataFrame:
        """Process one day's crawls through all four layers and return the `runs` report.

        A feed fails if no attempt reads it completely, or if a required field is missing from all
        of its records. Its existing rows are then kept in the failed layer and downstream. Raises
        `FailedFeedsError` at the end if no feed reaches Gold, or if any fails and the source is
        strict. A rerun, even after an interruption, fetches only the feeds that have not landed.
        """
        landing_path = f"{self.root}/landing"
        report = Table(self.spark, f"{self.root}/reports/feeds/{run_date}")
        lenient_source = replace(source, strict=False)
        feeds = lenient_source.land(
            landing_path, report, report.exists(), self.max_attempts
        )
        bucket = feed_bucket(self.spark, landing_path)
        landed_feeds = feeds.filter("fresh").select("feed_id", bucket)
        bronze, silver, gold = map(self.table, ("bronze", "silver", "gold"))

        records = join_lookup(
            read_landing(self.spark, landing_path), landed_feeds, ["feed_id"]
        )
        bronze.merge(landed_feeds, self._to_bronze(records))
        if show_bronze:
            preview(bronze.read()).show()
        with ScratchDir(self.spark, "feed-lake") as scratch:
            schema_checks = scratch.keep(
                self._missing_fields(_read_feed_rows(landed_feeds, bronze))
            )
            valid_feeds = schema_checks.filter(F.col("missing_fields").isNull()).select(
                _FEED_KEY_COLUMNS
            )
            silver.merge(
                valid_feeds, self._to_silver(_read_feed_rows(valid_feeds, bronze))
            )
            group_keys = [*_FEED_KEY_COLUMNS, *self.spec.group_keys]
            gold.merge(
                valid_feeds,
                count_by(
                    _read_feed_rows(valid_feeds, silver),
                    group_keys,
                    self.spec.count_name,
                ),
            )
            self.runs(run_date).overwrite(
                _build_run_report(feeds.join(schema_checks, "feed_id", "left"))
            )

        runs = self.runs(run_date).read()
        failed, total = runs.agg(F.count("failed_layer"), F.count("*")).first()
        if failed == total or (failed and source.strict):
            raise FailedFeedsError(
                f"{failed} of {total} feeds failed; see {self.runs(run_date).path}"
            )
        return runs

    def _to_bronze(self, records: DataFrame) -> DataFrame:
        """Extract the mapped fields, with missing names in `_absent` and extra fields in `_others`."""
        field_names = self.spec.raw_fields
        schema = StructType([StructField(name, VariantType()) for name in field_names])
        parsed = records.select(
            *_FEED_KEY_COLUMNS,
            F.from_json(RECORD_KEY, schema).alias("mapped"),
            F.from_json(RECORD_KEY, "map<string, string>").alias("all"),
        )
        return parsed.select(
            *_FEED_KEY_COLUMNS,
            *(
                to_canonical_text(F.col("mapped")[name]).alias(name)
                for name in field_names
            ),
            F.array_except(F.lit(field_names), F.map_keys("all")).alias("_absent"),
            F.map_filter("all", lambda key, _: ~key.isin(field_names)).alias("_others"),
        )

    def _missing_fields(self, bronze: DataFrame) -> DataFrame:
        required_fields = (
            name
            for name in self.spec.raw_fields
            if name not in self.spec.optional_fields
        )
        missing = concat_matching_names(
            {
                name: F.every(F.array_contains("_absent", name))
                for name in required_fields
            }
        )
        return bronze.groupBy(_FEED_KEY_COLUMNS).agg(
            F.nullif(missing, F.lit("")).alias("missing_fields")
        )

    def _to_silver(self, bronze: DataFrame) -> DataFrame:
        deduplicated = drop_duplicate_rows(
            select_rename(
                bronze,
                {
                    **dict(zip(_FEED_KEY_COLUMNS, _FEED_KEY_COLUMNS)),
                    **self.spec.columns,
                },
            )
        )
        numeric_cols = {
            name: parse_number(field(name)) for name in self.spec.number_fills
        }
        return clean_values(deduplicated.withColumns(numeric_cols), self.spec)


def _read_feed_rows(feeds: DataFrame, table: Table) -> DataFrame:
    return join_lookup(
        table.read_folders(table.folders_of(feeds)),
        feeds,
        _FEED_KEY_COLUMNS,
        "left_semi",
    )


def _build_run_report(feeds: DataFrame) -> DataFrame:
    landing_failed = ~F.col("fresh")
    has_missing_fields = F.col("missing_fields").isNotNull()
    error_col_aliases = {
        "outcome": "outcome",
        "stop_status": "status",
        "error_text": "error_text",
    }
    return feeds.select(
        "feed_id",
        "run_date",
        F.when(landing_failed, "landing")
        .when(has_missing_fields, "silver")
        .alias("failed_layer"),
        *(
            F.when(landing_failed, F.col(name)).alias(alias)
            for name, alias in error_col_aliases.items()
        ),
        "missing_fields",
    )
