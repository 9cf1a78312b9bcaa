import os
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest

from lauter.session import build_session, using_settings
from lauter.sources.tables import Table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The JVM's optimising compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(using_settings(spark, settings))


@pytest.fixture
def stop_mid_rewrite(monkeypatch):
    """Return a context manager that makes a partition overwrite fail after deleting the old rows."""
    original_overwrite = Table.overwrite_partitions

    def partially_overwrite_and_fail(table, df):
        plain_table = Table(table.spark, table.path, table.partition_column)
        original_overwrite(plain_table, df.dropDuplicates([table.partition_column]))
        raise RuntimeError("stopped for the test")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Table, "overwrite_partitions", partially_overwrite_and_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of small hand-written tables that cover edge cases."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
