import json

from lauter.cli import main
from tests.helpers import make_page_body, collect_rows


def test_refresh_from_url_template(spark, tmp_path):
    for page, body in enumerate(
        [make_page_body("a", "b", country="x "), make_page_body("c"), "[]"], 1
    ):
        (tmp_path / f"page-{page}-200").write_text(body)
    url = f"{tmp_path.as_uri()}/page-{{page}}-{{per_page}}"
    assert (
        main(
            ["refresh", str(tmp_path / "lake"), "--url", url, "--header", "Accept: */*"]
        )
        == 0
    )
    gold_df = spark.read.parquet(str(tmp_path / "lake" / "gold"))
    assert set(collect_rows(gold_df, "country", "total_breweries")) == {
        ("X", 2),
        ("", 1),
    }


def test_refresh_delivered_files_with_custom_spec(spark, tmp_path):
    spec = {
        "columns": {"sku": "id", "style": "style"},
        "tidied": ["style"],
        "group_keys": ["style"],
        "count_name": "beers",
        "partition_source": "style",
        "partition_column": "style_value",
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    command = [
        "refresh",
        str(tmp_path),
        "--delivered",
        "--spec",
        str(tmp_path / "spec.json"),
    ]
    assert main(command) == 1
    (tmp_path / "landing").mkdir()
    beers = [{"sku": 1, "style": "pale ALE"}, {"sku": 2, "style": " Pale ale"}]
    (tmp_path / "landing" / "beers.json").write_text(json.dumps(beers))
    assert main(command) == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "gold"))) == {
        ("Pale Ale", 2, "Pale Ale"): 1
    }


def test_queries_can_be_listed_and_run(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_cities_per_country: The ten cities" in capsys.readouterr().out
    assert (
        main(["query", "bronze_preview", odd_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
    assert main(["query", "no_such_query", odd_dir]) == 1
