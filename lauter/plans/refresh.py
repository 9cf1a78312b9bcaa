"""The daily refresh: build Landing, Bronze, Silver and Gold in order under one root directory."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lauter.errors import NoRecordsError, NoFeedsIngestedError, IncompleteTableError
from lauter.operators.ordering import preview
from lauter.plans.bronze import (
    load_bronze_from_json_arrays,
    load_bronze_from_json_lines,
)
from lauter.plans.gold import build_gold
from lauter.plans.landing import RECORD_KEY, land_feeds
from lauter.plans.silver import build_silver
from lauter.presets import LISTINGS
from lauter.sources import filesystem
from lauter.sources.http import CrawlSettings, crawl_feeds
from lauter.sources.json_files import write_json_lines
from lauter.sources.tables import Table
from lauter.spec import TableSpec, require_columns
from lauter.workspace import ScratchDir

log = logging.getLogger(__name__)

LAYERS = ("landing", "bronze", "silver", "gold")
_FEED_REPORT_PATH = "reports/feeds"


@dataclass(frozen=True)
class Lake:
    """The four layers of one feed, each in a directory of the same name under `root`.

    Each layer's build ends by writing a commit marker (`_receipt.json`) that records the upstream
    version it was built from. A layer without this marker is incomplete, even if it has data files.
    """

    spark: SparkSession
    root: str
    spec: TableSpec = LISTINGS

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, layer: str) -> DataFrame:
        """Read 'bronze', 'silver' or 'gold', raising if no refresh has completed that layer."""
        if not self._receipt(layer):
            raise IncompleteTableError(f"no refresh has finished {self.path(layer)}")
        partition_column = None if layer == "bronze" else self.spec.partition_column
        return Table(self.spark, self.path(layer), partition_column).read()

    def refresh(
        self,
        source: Source,
        run_id: str | None = None,
        until: str = "gold",
        *,
        refetch: bool = True,
        show_bronze: bool = False,
    ) -> list[str]:
        """Build each layer through `until` from its stored upstream; return the built layer names.

        A failure leaves downstream layers untouched. The refresh fails if no feed is ingested or
        if a mapped field from the previous run is missing. Reusing a `run_id` resumes that run:
        completed layers are skipped and, with `refetch`, feeds that were not ingested are retried.
        Without a `run_id`, everything is rebuilt. `show_bronze` prints 20 rows.
        """
        silver_path = self.path("silver")
        gold_path = self.path("gold")
        jobs = {
            "landing": lambda: source.write_landing(self),
            "bronze": lambda: source.write_bronze(self),
            "silver": self._build_silver,
            "gold": lambda: build_gold(self.spark, silver_path, gold_path, self.spec),
        }
        built_layers = []
        upstream_version = run_id or uuid.uuid4().hex
        for layer in LAYERS[: LAYERS.index(until) + 1]:
            commit_marker = self._receipt(layer)
            if commit_marker.get("built_from") != upstream_version:
                log.info("building %s", self.path(layer))
                if layer == "landing" and commit_marker:
                    # Landing is updated in place; other layers lose their marker on overwrite.
                    self._write_receipt(layer, {})
                jobs[layer]()
                built_layers.append(layer)
            elif (
                layer == "landing"
                and refetch
                and self._complete_landing(source, commit_marker)
            ):
                built_layers.append(layer)
            if layer in built_layers:
                commit_marker = {
                    "built_from": upstream_version,
                    "version": uuid.uuid4().hex,
                }
                self._write_receipt(layer, commit_marker)
            if layer == "bronze" and show_bronze:
                preview(self.read(layer)).show()
            upstream_version = commit_marker["version"]
        return built_layers

    def _complete_landing(self, source: Source, commit_marker: dict[str, str]) -> bool:
        """Retry the feeds this run failed to ingest and return whether any succeeded."""
        if not isinstance(source, PagedFeeds):
            return False
        report = Table(self.spark, self.path(_FEED_REPORT_PATH))
        num_fresh = report.read().filter("fresh").count()
        if num_fresh == report.read().count():
            return False
        # Bump the version first so that an interrupted retry invalidates downstream layers.
        self._write_receipt("landing", {**commit_marker, "version": uuid.uuid4().hex})
        if (
            source.land(self.path("landing"), report, again=True)
            .filter("fresh")
            .count()
            > num_fresh
        ):
            return True
        self._write_receipt("landing", commit_marker)
        return False

    def _build_silver(self) -> None:
        """Build Silver, reading never-seen mapped fields as null and failing on dropped ones."""
        bronze_path = self.path("bronze")
        marker_path = self.path("reports/_mapped_fields.json")
        seen_fields = json.loads(
            filesystem.read_marker(self.spark, marker_path) or "[]"
        )
        unseen_fields = [
            name for name in self.spec.raw_fields if name not in seen_fields
        ]
        lenient_spec = replace(
            self.spec, optional_fields=[*self.spec.optional_fields, *unseen_fields]
        )
        build_silver(self.spark, bronze_path, self.path("silver"), lenient_spec)
        present_fields = set(self.spec.raw_fields).intersection(
            self.read("bronze").columns
        )
        filesystem.write_marker(
            self.spark, marker_path, json.dumps(sorted(present_fields))
        )

    def _write_receipt(self, layer: str, commit_marker: dict[str, str]) -> None:
        filesystem.write_marker(
            self.spark, self._receipt_path(layer), json.dumps(commit_marker)
        )

    def _receipt(self, layer: str) -> dict[str, str]:
        return json.loads(
            filesystem.read_marker(self.spark, self._receipt_path(layer)) or "{}"
        )

    def _receipt_path(self, layer: str) -> str:
        return f"{self.path(layer)}/_receipt.json"


class Source(ABC):
    """A data source that writes records to Landing and loads them from there into Bronze."""

    @abstractmethod
    def write_landing(self, lake: Lake) -> None: ...

    @abstractmethod
    def write_bronze(self, lake: Lake) -> None: ...


class PagedFeeds(Source):
    """Base class for paginated feeds. With `strict`, a single failed feed fails the run."""

    strict: bool

    @abstractmethod
    def fetch(self, log_path: str, excluded_feeds: DataFrame) -> DataFrame:
        """Return the responses for all feeds whose `feed_id` is not in `excluded_feeds`."""

    def land(
        self,
        landing_path: str,
        report: Table,
        again: bool,
        max_attempts: int | None = None,
    ) -> DataFrame:
        """Fetch the feeds into Landing. With `again`, skip those marked fresh in `report`."""
        empty_df = report.spark.range(0).toDF("feed_id").limit(0)
        with ScratchDir(report.spark, "responses") as scratch:
            return land_feeds(
                self.fetch(
                    scratch.new_path(),
                    report.read().filter("fresh") if again else empty_df,
                ),
                landing_path,
                report_path=report.path,
                strict=self.strict,
                max_attempts=max_attempts,
                extend_report=again,
            )

    def write_landing(self, lake: Lake) -> None:
        landing_path = lake.path("landing")
        report = Table(lake.spark, lake.path(_FEED_REPORT_PATH))
        # On the initial load, a crawl from an earlier date also counts as new data.
        new_data_filter = (
            "fresh"
            if Table(lake.spark, lake.path("gold")).exists()
            else "landed IS NOT NULL"
        )
        if (
            self.land(landing_path, report, again=False)
            .filter(new_data_filter)
            .isEmpty()
        ):
            raise NoFeedsIngestedError(
                f"no feed could be read to its end; see {report.path}"
            )

    def write_bronze(self, lake: Lake) -> None:
        landing_path = lake.path("landing")
        bronze_path = lake.path("bronze")
        load_bronze_from_json_lines(
            lake.spark, landing_path, bronze_path, lake.spec, within=RECORD_KEY
        )


@dataclass(frozen=True)
class LiveFeeds(PagedFeeds):
    """Paginated feeds fetched over HTTP. `feeds` has a `feed_id` and `url_template` per feed."""

    feeds: DataFrame
    run_date: dt.date
    settings: CrawlSettings | None = None
    strict: bool = False

    def fetch(self, log_path: str, excluded_feeds: DataFrame) -> DataFrame:
        feeds = self.feeds.join(excluded_feeds, "feed_id", "left_anti")
        return crawl_feeds(feeds, log_path, self.run_date, self.settings)


@dataclass(frozen=True)
class LoggedPages(PagedFeeds):
    """Paginated feeds replayed from an existing response log."""

    responses: DataFrame
    strict: bool = False

    def fetch(self, log_path: str, excluded_feeds: DataFrame) -> DataFrame:
        return self.responses.join(excluded_feeds, "feed_id", "left_anti")


@dataclass(frozen=True)
class Records(Source):
    """Typed records from any DataFrame."""

    rows: DataFrame

    def write_landing(self, lake: Lake) -> None:
        require_columns(lake.spec.raw_fields, self.rows.columns, "the feed")
        if self.rows.isEmpty():
            raise NoRecordsError(
                f"the feed is empty; {lake.path('landing')} is unchanged"
            )
        write_json_lines(self.rows, lake.path("landing"))

    def write_bronze(self, lake: Lake) -> None:
        load_bronze_from_json_lines(
            lake.spark, lake.path("landing"), lake.path("bronze"), lake.spec
        )


@dataclass(frozen=True)
class DeliveredFiles(Source):
    """Files written to Landing by an external process, each containing one JSON array."""

    strict: bool = False

    def write_landing(self, lake: Lake) -> None:
        if not filesystem.has_data(lake.spark, lake.path("landing")):
            raise NoRecordsError(f"nothing was delivered to {lake.path('landing')}")

    def write_bronze(self, lake: Lake) -> None:
        load_bronze_from_json_arrays(
            lake.spark,
            lake.path("landing"),
            lake.path("bronze"),
            lake.spec,
            report_path=lake.path("reports/unreadable_files"),
            strict=self.strict,
        )
