import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lauter.errors import LauterError, SpecError, IncompleteTableError
from lauter.plans.compaction import compact, compute_file_statistics
from lauter.sources import filesystem
from lauter.sources.tables import Buckets, Table
from tests.helpers import data_files, folders, make_df, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "place")


def items(spark, **place_by_id):
    rows = [{"id": item_id, "place": place} for item_id, place in place_by_id.items()]
    return make_df(spark, rows, "id string, place string")


def test_special_partition_values_round_trip(spark, table):
    places = [
        "007",
        "a/b:c",
        "50%",
        "é楠",
        "\tx",
        "it's",
        "a=b",
        "[x]*{y}",
        "_x",
        "x\xa0",
        "a+b",
    ]
    table.overwrite(items(spark, blank="", **{place: place for place in places}))
    assert dict(table.read().collect()) == {
        "blank": None,
        **{place: place for place in places},
    }


@pytest.mark.parametrize("place", ["007", None])
def test_externally_written_partition_values_are_read_as_strings(spark, table, place):
    items(spark, a=place).write.partitionBy("place").parquet(table.path)
    assert table.read().dtypes == [("id", "string"), ("place", "string")]
    assert table.read().first().place == place


def test_overwrite_drops_stale_partitions_even_in_dynamic_mode(spark, configure, table):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(items(spark, a="X", b="Y"))
    table.overwrite(items(spark, c="X"))
    assert (collect_rows(table.read()), folders(table.path)) == (
        {("c", "X"): 1},
        {"place=X"},
    )


def test_read_partitions_prunes_other_partitions(spark, table, tmp_path):
    table.overwrite(items(spark, a="X", b="Y", c=""))
    for file in (tmp_path / "table" / "place=Y").glob("part-*"):
        file.write_text("made unreadable for the test")
    assert set(collect_rows(table.read_partitions(["X", "", "nowhere"]))) == {
        ("a", "X"),
        ("c", None),
    }


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_partitions_preserves_other_partitions(
    spark, configure, table, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    table.overwrite(items(spark, a="X", b="it's/Y", c="", d="Z"))
    original_files = data_files(f"{table.path}/place=Z")
    table.replace_partitions(items(spark, e="X", f="Z"), ["X", "it's/Y", "", "nowhere"])
    assert set(collect_rows(table.read())) == {("e", "X"), ("d", "Z")}
    assert folders(table.path) == {"place=X", "place=Z"}
    assert data_files(f"{table.path}/place=Z") == original_files


def test_merge_can_empty_and_repopulate_table(spark, table):
    df = items(spark, a="X")
    table.overwrite(df)
    table.merge(df.select("id"), df.limit(0))
    assert (table.read().collect(), folders(table.path)) == ([], set())
    table.merge(df.select("id"), df)
    assert collect_rows(table.read()) == {("a", "X"): 1}


def test_recovers_rewrite_interrupted_after_deleting_old_files(
    spark, table, stop_mid_rewrite
):
    table.overwrite(items(spark, a="X", b="X", c="Y"))
    updates_df = items(spark, a="Z")
    with stop_mid_rewrite():
        table.merge(updates_df.select("id"), updates_df)
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()
    assert collect_rows(table.read()) == {("a", "Z"): 1, ("b", "X"): 1, ("c", "Y"): 1}


def test_read_rejects_table_with_uncommitted_write(spark, table, tmp_path):
    table.overwrite(items(spark, a="X"))
    (tmp_path / "table" / "_temporary").mkdir()
    with pytest.raises(IncompleteTableError):
        table.read()


def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, table, monkeypatch
):
    def fail_after_partial_move(spark, source, target):
        monkeypatch.undo()
        filesystem.move_data(spark, f"{source}/place=X", f"{target}/place=X")
        raise RuntimeError("stopped for the test")

    table.overwrite(items(spark, a="X"))
    monkeypatch.setattr(filesystem, "move_data", fail_after_partial_move)
    with pytest.raises(RuntimeError):
        table.append(items(spark, b="X", c="a:b/%"), "writer", 0)
    with pytest.raises(IncompleteTableError):
        table.read()
    table.append(items(spark, b="X", c="a:b/%"), "writer", 0)
    assert collect_rows(table.read()) == {
        ("a", "X"): 1,
        ("b", "X"): 1,
        ("c", "a:b/%"): 1,
    }
    with pytest.raises(SpecError, match="other"):
        table.append(items(spark, d="X").withColumnRenamed("id", "other"))


def test_compaction_rejects_spark_file_sink_table(spark, table, tmp_path):
    table.overwrite(items(spark, a="X"))
    (tmp_path / "table" / "_spark_metadata").mkdir()
    with pytest.raises(LauterError, match="file sink"):
        compact(table, max_file_rows=100)


def test_buckets_survive_overwrite_and_are_dropped_with_their_partition(spark, table):
    df = items(spark, **{f"x{i}": "X" for i in range(40)}, i="", j="Y")
    Table(spark, table.path, "place", buckets=Buckets("id", 3)).overwrite(df)
    table.overwrite(df)
    assert len(folders(f"{table.path}/place=X")) == 3
    table.replace_partitions(items(spark, k="X"), ["X", ""])
    assert collect_rows(table.read()) == {("k", "X"): 1, ("j", "Y"): 1}
    table.merge(items(spark, j="Y").select("id"), items(spark))
    assert folders(table.path) == {"place=X"}


def write_fragmented_table(spark, table):
    """Write three fragmented partitions (one skewed, of identical rows) and one compact one."""
    place_col = F.when(F.col("id") < 2000, "big").when(F.col("id") < 2101, "mid")
    df = spark.range(2130).select(F.lit("same").alias("id"), place_col.alias("place"))
    df = df.repartition(45).union(items(spark, a="tidy"))
    df.write.partitionBy("place").parquet(table.path)
    return collect_rows(table.read())


def test_compaction_bounds_file_count_and_size_and_preserves_rows(spark, table):
    expected_rows = write_fragmented_table(spark, table)
    unfragmented_files = data_files(f"{table.path}/place=tidy")
    compact(table, max_file_rows=100)
    assert collect_rows(table.read()) == expected_rows
    assert data_files(f"{table.path}/place=tidy") == unfragmented_files
    for partition in compute_file_statistics(table).collect():
        min_files = -(-partition.row_count // 100)
        assert min_files <= partition.file_count <= 2 * min_files
    row_counts = [
        pq.read_metadata(f"{table.path}/{file}").num_rows
        for file in data_files(table.path)
    ]
    assert max(row_counts) == 100


def test_interrupted_compaction_preserves_rows(spark, table, stop_mid_rewrite):
    expected_rows = write_fragmented_table(spark, table)
    with stop_mid_rewrite():
        compact(table, max_file_rows=100)
    compact(table, max_file_rows=100)
    assert collect_rows(table.read()) == expected_rows
    assert (
        compute_file_statistics(table).agg(F.max("largest_file_rows")).first()[0] == 100
    )
