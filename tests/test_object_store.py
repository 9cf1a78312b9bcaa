"""Tests for the S3A connector settings, using a fake endpoint and credentials."""

import pytest

from lauter.queries.layers import BREWERIES_BY_LOCATION_SQL, object_store_layers
from lauter.sources.object_store import ObjectStore
from tests.helpers import assert_matches_sql

STORE = ObjectStore(
    "lake", "store.invalid:9000", "made-up-id", "made-up-key", True, use_tls=False
)


def test_settings_for_self_hosted_store():
    bucket_prefix = "spark.hadoop.fs.s3a.bucket.lake"
    assert STORE.session_settings(["connector.jar", "sdk.jar"]) == {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        f"{bucket_prefix}.endpoint": "store.invalid:9000",
        f"{bucket_prefix}.access.key": "made-up-id",
        f"{bucket_prefix}.secret.key": "made-up-key",
        f"{bucket_prefix}.path.style.access": "true",
        f"{bucket_prefix}.connection.ssl.enabled": "false",
        "spark.jars": "connector.jar,sdk.jar",
    }
    assert STORE.uri("/breweries/") == "s3a://lake/breweries"


def test_defaults_enable_tls_and_defer_credentials_to_hadoop():
    assert ObjectStore("lake").hadoop_options() == {
        "fs.s3a.bucket.lake.path.style.access": "false",
        "fs.s3a.bucket.lake.connection.ssl.enabled": "true",
    }


def test_credentials_require_both_keys_and_are_hidden_from_repr():
    assert "made-up" not in repr(STORE)
    with pytest.raises(ValueError):
        ObjectStore("lake", access_key="made-up-id")


def test_writes_layers_to_bucket_and_applies_hadoop_options(
    spark, odd_dir, tmp_path, monkeypatch
):
    # Simulate the store with a ViewFS mount, which also resolves only through the session config.
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri())
    monkeypatch.setattr(
        ObjectStore, "uri", lambda _, prefix: f"viewfs://lake/data/{prefix}"
    )
    gold = object_store_layers(session, odd_dir, STORE)
    assert_matches_sql(gold, odd_dir, BREWERIES_BY_LOCATION_SQL)
    assert {layer.name for layer in tmp_path.glob("*/*")} == {
        "bronze",
        "silver",
        "gold",
    }
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert {
        name: hadoop_conf.get(name) for name in STORE.hadoop_options()
    } == STORE.hadoop_options()
