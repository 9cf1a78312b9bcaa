"""The command line: run the daily refresh, or any query, from a scheduler or by hand."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from lauter import queries
from lauter.errors import LauterError
from lauter.plans.refresh import (
    LAYERS,
    DeliveredFiles,
    Lake,
    LiveFeeds,
    LoggedPages,
    Source,
)
from lauter.presets import LISTINGS
from lauter.session import build_session
from lauter.sources.http import CrawlSettings
from lauter.sources.object_store import ObjectStore
from lauter.spec import TableSpec

log = logging.getLogger("lauter")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except LauterError as error:
        log.error("%s", error)
        return 1
    return 0


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `lauter.queries` that require only `spark` and `data_dir`."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lauter", description=__doc__)
    commands = parser.add_subparsers(required=True)

    refresh = commands.add_parser(
        "refresh", help="build Landing, Bronze, Silver and Gold"
    )
    refresh.set_defaults(command=_refresh)
    refresh.add_argument(
        "root", help="folder or s3a:// address that holds the four layers"
    )
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", help="address of a live feed, with {page} and {per_page}"
    )
    source.add_argument(
        "--feeds", help="Parquet table of live feeds: feed_id and url_template"
    )
    source.add_argument(
        "--responses", help="Parquet log of responses that were fetched earlier"
    )
    source.add_argument(
        "--delivered", action="store_true", help="use the files in ROOT/landing"
    )
    refresh.add_argument(
        "--header", action="append", default=[], type=_header, help="NAME: VALUE"
    )
    refresh.add_argument(
        "--attempts", type=int, default=CrawlSettings.attempts, help="per feed"
    )
    refresh.add_argument(
        "--spec", type=Path, help="JSON table specification; default: breweries"
    )
    refresh.add_argument(
        "--run-id", help="repeat an id to resume that run where it stopped"
    )
    refresh.add_argument(
        "--until", choices=LAYERS, default="gold", help="the last layer to build"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="fail on any bad feed or file"
    )
    refresh.add_argument(
        "--no-refetch", action="store_true", help="resume without failed feeds"
    )
    refresh.add_argument(
        "--show-bronze", action="store_true", help="print 20 rows of Bronze"
    )
    refresh.add_argument("--s3-endpoint", help="address of an S3-compatible store")
    refresh.add_argument(
        "--s3-path-style", action="store_true", help="put the bucket in the path"
    )
    refresh.add_argument("--s3-no-tls", action="store_true", help="connect without TLS")

    query = commands.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query.set_defaults(command=_query)
    query.add_argument("name", help="see the list command")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new folder for the result; default: print 20 rows"
    )

    commands.add_parser("list", help="describe the queries").set_defaults(command=_list)
    return parser


def _header(text: str) -> tuple[str, str]:
    name, colon, value = text.partition(":")
    if not colon:
        raise argparse.ArgumentTypeError("write a header as 'NAME: VALUE'")
    return name.strip(), value.strip()


def _refresh(options: argparse.Namespace) -> None:
    spec = (
        TableSpec.from_json(options.spec.read_text("utf-8"))
        if options.spec
        else LISTINGS
    )
    spark = build_session()
    root_uri = urlsplit(options.root)
    has_s3_options = options.s3_endpoint or options.s3_path_style or options.s3_no_tls
    if root_uri.scheme == "s3a" and has_s3_options:
        # Credentials never go on the command line; Hadoop reads them from the environment.
        s3_kwargs = {
            "path_style": options.s3_path_style,
            "use_tls": not options.s3_no_tls,
        }
        ObjectStore(root_uri.netloc, options.s3_endpoint, **s3_kwargs).attach(spark)
    lake = Lake(spark, options.root, spec)
    kwargs = {"refetch": not options.no_refetch, "show_bronze": options.show_bronze}
    layers = lake.refresh(
        _build_source(spark, options), options.run_id, options.until, **kwargs
    )
    log.info("built: %s", ", ".join(layers) or "nothing, as this run had finished")


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.delivered:
        return DeliveredFiles(options.strict)
    if options.responses:
        return LoggedPages(spark.read.parquet(options.responses), options.strict)
    if options.feeds:
        feeds = spark.read.parquet(options.feeds)
    else:
        feeds = spark.createDataFrame(
            [(1, options.url)], "feed_id bigint, url_template string"
        )
    settings = CrawlSettings(headers=dict(options.header), attempts=options.attempts)
    return LiveFeeds(
        feeds, dt.datetime.now(dt.timezone.utc).date(), settings, options.strict
    )


def _query(options: argparse.Namespace) -> None:
    query = find_queries().get(options.name)
    if query is None:
        raise LauterError(f"there is no query {options.name}; see the list command")
    result = query(build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(_options: argparse.Namespace) -> None:
    entries = sorted(find_queries().items())
    print(
        "".join(
            f"{name}: {query.__doc__.splitlines()[0]}\n" for name, query in entries
        ),
        end="",
    )
