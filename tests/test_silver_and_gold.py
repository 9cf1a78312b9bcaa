from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lauter.errors import LayerMismatchError, SpecError
from lauter.operators.cleaning import add_partition_column
from lauter.plans.gates import apply_quality_gate, reconcile_layers
from lauter.plans.gold import build_gold, export_numbered_counts
from lauter.plans.silver import (
    build_silver,
    publish_silver,
    reload_partitions,
    silver_table,
)
from lauter.presets import LISTINGS
from tests.helpers import (
    data_files,
    folders,
    make_listing,
    make_raw_df,
    collect_rows,
    make_silver_df,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def paths(tmp_path):
    return [str(tmp_path / layer) for layer in ("bronze", "silver", "gold")]


def make_varied_listings(spark):
    texts = ["é", "a", "", "Z", "\U0001f37a", "\uff21"]
    keys = [
        dict(zip(LISTINGS.group_keys, values)) for values in product(texts, repeat=4)
    ]
    return make_silver_df(spark, (make_listing("x", **key) for key in keys))


def read_rows_in_filename_order(directory, columns):
    files = sorted(Path(directory).glob("part-*"))
    tables = (pq.ParquetFile(file).read(list(columns)).to_pylist() for file in files)
    return [tuple(row.values()) for table in tables for row in table]


def test_missing_mapped_column_fails_before_writing(spark, paths):
    bronze, silver, _ = paths
    publish_silver(make_raw_df(spark, {"id": "a"}), silver)
    files_before = data_files(silver)
    make_raw_df(spark, {"id": "b"}).drop("street").write.parquet(bronze)
    with pytest.raises(SpecError, match="street"):
        build_silver(spark, bronze, silver)
    assert data_files(silver) == files_before


@pytest.mark.parametrize("target", ["{root}/bronze/", "file://{root}/bronze", "{root}"])
def test_job_rejects_output_path_overlapping_input(spark, tmp_path, target):
    make_raw_df(spark, {"id": "a"}).write.parquet(f"{tmp_path}/bronze")
    with pytest.raises(ValueError, match="while reading"):
        build_silver(spark, f"{tmp_path}/bronze", target.format(root=tmp_path))
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 1


def test_gold_files_are_sorted_and_retain_country_column(spark, configure, paths):
    _, silver, gold = paths
    silver_table(spark, silver).overwrite(
        add_partition_column(make_varied_listings(spark), LISTINGS)
    )
    configure(NO_COALESCE_CONF)
    build_gold(spark, silver, gold)
    assert len(folders(gold)) == 6 < len(data_files(gold))
    for partition_dir in folders(gold):
        keys = read_rows_in_filename_order(
            f"{gold}/{partition_dir}", LISTINGS.group_keys
        )
        assert len(keys) == 6**3
        assert keys == sorted(keys)


def test_exported_rows_are_sorted_and_numbered_across_files(spark, configure, tmp_path):
    configure(NO_COALESCE_CONF)
    export_numbered_counts(make_varied_listings(spark), str(tmp_path))
    rows = read_rows_in_filename_order(tmp_path, ["line_no", *LISTINGS.group_keys])
    assert len(data_files(tmp_path)) > 1
    assert [row[0] for row in rows] == list(range(1, 6**4 + 1))
    assert rows == sorted(rows, key=lambda row: row[1:])


def test_reload_overwrites_only_selected_partitions(spark, tmp_path):
    old_df = make_raw_df(
        spark, *({"id": "old", "country": name} for name in ["a", "b", "c", None])
    )
    new_df = make_raw_df(
        spark, *({"id": "new", "country": name} for name in [" a", "c", "d"])
    )
    publish_silver(old_df, str(tmp_path))
    files_before = data_files(tmp_path / "country_value=C")
    for _ in range(2):
        silver = reload_partitions(new_df, str(tmp_path), ["A", "B", ""])
        assert collect_rows(silver.read(), "id_brewery", "country") == {
            ("new", "A"): 1,
            ("old", "C"): 1,
        }
    assert data_files(tmp_path / "country_value=C") == files_before


def test_quality_gate_routes_each_row_to_passed_or_quarantine(spark, tmp_path):
    valid_row = make_listing(
        "a", brewery_type="micro", country="X", state_province="Y", city="Z"
    )
    rows = [
        valid_row,
        valid_row,
        {**valid_row, "latitude": float("nan")},
        make_listing(" ", longitude=181.0),
    ]
    result = apply_quality_gate(
        make_silver_df(spark, rows), str(tmp_path / "ok"), str(tmp_path / "bad")
    )
    assert collect_rows(result.passed.read(), "id_brewery") == {("a",): 2}
    assert folders(result.passed.path) == {"country_value=X"}
    reasons = collect_rows(result.quarantine.read(), "reasons")
    assert reasons == {
        ("bad_position",): 1,
        ("no_id,no_type,no_location,bad_position",): 1,
    }


def test_reconciliation_fails_when_gold_is_stale(spark, paths):
    bronze, silver, gold = paths
    publish_silver(make_raw_df(spark, {"id": "a", "country": "x"}), silver)
    build_gold(spark, silver, gold)
    make_raw_df(
        spark, {"id": "a", "country": "x"}, {"id": "b", "country": "x"}
    ).write.parquet(bronze)
    build_silver(spark, bronze, silver)
    with pytest.raises(LayerMismatchError, match="1 rows for 'X', but Silver holds 2"):
        reconcile_layers(spark, bronze, silver, gold)
