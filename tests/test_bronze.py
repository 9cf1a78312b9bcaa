"""Tests for loading Landing files into Bronze. The malformed files are synthetic."""

import json
import random
from decimal import Decimal

import pytest

from lauter.errors import NoRecordsError, UnreadableFilesError
from lauter.plans.bronze import (
    load_bronze_from_json_arrays,
    load_bronze_from_json_lines,
)
from lauter.plans.declared import coerce_records, conform_to_schema, load_with_schema
from lauter.presets import LANDING_FILE_SCHEMA
from lauter.sources.tables import Table
from tests.helpers import data_files, make_df, collect_rows


@pytest.fixture
def bronze(spark, tmp_path):
    return Table(spark, str(tmp_path / "bronze"))


@pytest.fixture
def load(spark, tmp_path_factory, bronze):
    def load_files(strict=False, **files):
        landing_dir = tmp_path_factory.mktemp("landing")
        for name, content in files.items():
            text = (
                content if isinstance(content, str) else json.dumps(content, indent=2)
            )
            (landing_dir / f"{name} é.json").write_text(text, "utf-8")
        unreadable_df = load_bronze_from_json_arrays(
            spark, str(landing_dir), bronze.path, strict=strict
        )
        return {
            row.path.rsplit("/")[-1].split("%20")[0] for row in unreadable_df.collect()
        }

    return load_files


def test_loads_all_fields_with_inferred_types(load, bronze):
    record = {
        "id": "a",
        "taps": 3,
        "rating": 1,
        "origin": {"verified": True},
        "tags": ["x"],
    }
    load(
        one=[record, record],
        two=[{"taps": "", "rating": 2.5, "licence": 10**21, "a.b": None}],
    )
    assert {
        ("taps", "bigint"),
        ("rating", "double"),
        ("origin", "struct<verified:boolean>"),
        ("tags", "array<string>"),
        ("licence", "decimal(22,0)"),
        ("a.b", "string"),
        ("id", "string"),
    } == set(bronze.read().dtypes)
    actual = collect_rows(
        bronze.read(), "id", "taps", "rating", "origin.verified", "licence"
    )
    assert actual == {
        ("a", 3, 1.0, True, None): 2,
        (None, None, 2.5, None, Decimal(10**21)): 1,
    }


def test_infers_mapped_field_types_without_adding_missing_fields(load, bronze):
    load(
        one=[
            {"id": "a", "phone": 5550100, "longitude": 1.5, "latitude": 2},
            {"latitude": ""},
        ]
    )
    expected_types = {
        "id": "string",
        "latitude": "string",
        "longitude": "double",
        "phone": "bigint",
    }
    assert bronze.read().dtypes == list(expected_types.items())


def test_conform_to_schema_serializes_non_string_text_fields_as_json(load, bronze):
    load(
        one=[
            {
                "phone": 5551234567.0,
                "name": {"en": "x"},
                "city": ["y"],
                "id": 1.5,
                "street": 7,
            }
        ]
    )
    actual = collect_rows(
        conform_to_schema(bronze.read()), "phone", "name", "city", "id", "street"
    )
    assert actual == {("5551234567.0", '{"en":"x"}', '["y"]', "1.5", "7"): 1}


def test_ignores_byte_order_mark_and_keeps_empty_records(load, bronze):
    assert load(marked="\ufeff[{}, {}]") == set()
    assert bronze.read().count() == 2


def test_batch_and_streaming_preserve_number_formatting(spark, load, bronze):
    numbers = ["5551234567.0", "1.50", "1e400", "-0", "12", "[1.10,2]"]
    content = (
        "[" + ", ".join(f'{{"phone": {value}}}' for value in [*numbers, '"text"']) + "]"
    )
    load(one=content)
    streamed_df = coerce_records(
        make_df(spark, [{"content": content}], LANDING_FILE_SCHEMA)
    )
    expected = {(value,): 1 for value in [*numbers, "text"]}
    assert (
        collect_rows(streamed_df, "phone")
        == collect_rows(bronze.read(), "phone")
        == expected
    )


def test_mixed_type_fields_preserve_original_text(load, bronze):
    load(
        one='[{"phone": 5550100, "longitude": 1.50}, {"phone": "", "longitude": "far"}]'
    )
    assert set(collect_rows(bronze.read(), "phone", "longitude")) == {
        ("5550100", "1.50"),
        ("", "far"),
    }
    assert set(collect_rows(conform_to_schema(bronze.read()), "longitude")) == {
        (1.5,),
        (None,),
    }


def test_resolves_duplicate_keys_and_case_collisions(load, bronze):
    colliding_json = (
        '[{"id": "a", "id": "b", "ID": 1, "n": 1, "n": "x", "o": {"k": 1, "K": 2}}]'
    )
    load(one=colliding_json, two=[{"Id": 3}])
    actual = collect_rows(bronze.read(), "id", "Id_", "ID__", "n", "o.k", "o.K_")
    assert set(actual) == {("b", None, 1, "x", 1, 2), (None, 3, None, None, None, None)}


@pytest.mark.parametrize("layout", ["arrays", "wrapped lines"])
def test_nested_blank_values_do_not_corrupt_other_fields(
    spark, tmp_path, load, bronze, layout
):
    rng = random.Random(6)
    templates = [
        1,
        [1],
        [[1.5]],
        {"id": 1, "name": [True]},
        [{"id": 1, "deep": {"name": [2]}}],
        [],
    ]

    def inject_blanks(template):
        if rng.random() < 0.2:
            return rng.choice(["", None])
        if isinstance(template, list):
            return [inject_blanks(item) for item in template * 3]
        return (
            {k: inject_blanks(v) for k, v in template.items()}
            if isinstance(template, dict)
            else template
        )

    records = [
        {
            **{
                f"x{n}": inject_blanks(template) for n, template in enumerate(templates)
            },
            "id": f"{id}",
            "name": "n",
        }
        for id in range(200)
    ]
    if layout == "arrays":
        load(one=records[:100], two=records[100:])
    else:
        jsonl_path = tmp_path / "lines.json"
        jsonl_path.write_text(
            "\n".join(json.dumps({"record": record}) for record in records)
        )
        load_bronze_from_json_lines(
            spark, str(jsonl_path), bronze.path, within="record"
        )
    expected = {(record["id"], "n", record["x0"] or None): 1 for record in records}
    assert collect_rows(bronze.read(), "id", "name", "x0") == expected
    assert dict(bronze.read().dtypes)["x2"] == "array<array<double>>"


def test_unreadable_files_are_reported_and_add_no_rows_or_columns(load, bronze):
    malformed_files = {
        "cut": '[{"id": "x", "stray": 1}, {"id',
        "zero": "",
        "mixed": [{"id": "y"}, "text"],
    }
    assert load(good=[{"id": "a"}], empty=[], **malformed_files) == set(malformed_files)
    assert collect_rows(bronze.read(), "id") == {("a",): 1}
    assert "stray" not in bronze.read().columns


def test_reload_overwrites_data_and_schema(load, bronze):
    load(one=[{"id": "a", "old": 1}])
    load(one=[{"id": "b"}])
    assert collect_rows(bronze.read(), "id") == {("b",): 1}
    assert "old" not in bronze.read().columns


@pytest.mark.parametrize(
    "error, arguments",
    [
        (UnreadableFilesError, {"strict": True, "good": [{"id": "b"}], "zero": ""}),
        (NoRecordsError, {"empty": [], "cut": "["}),
        (NoRecordsError, {"zero": ""}),
        (NoRecordsError, {}),
    ],
)
def test_failed_load_leaves_existing_table_unchanged(load, bronze, error, arguments):
    load(one=[{"id": "a"}])
    files_before = data_files(bronze.path)
    with pytest.raises(error):
        load(**arguments)
    assert data_files(bronze.path) == files_before


def test_load_with_schema_quarantines_invalid_input_with_original_text(spark, tmp_path):
    invalid_record = {"id": "b", "phone": 5550100, "latitude": "1,5", "extra": None}
    valid_record = {"id": "a", "latitude": "1.5", "longitude": ""}
    contents = [json.dumps([valid_record, invalid_record]), "[{", "", "[]"]
    files = [
        {"file_id": file_id, "content": text} for file_id, text in enumerate(contents)
    ]
    paths = str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    result = load_with_schema(make_df(spark, files, LANDING_FILE_SCHEMA), *paths)
    assert collect_rows(result.bronze.read(), "id", "latitude", "longitude") == {
        ("a", 1.5, None): 1
    }
    [rejected] = result.bad_records.read().collect()
    assert (rejected.bad_fields, json.loads(rejected.text)) == (
        "latitude,phone",
        invalid_record,
    )
    assert set(collect_rows(result.bad_files.read())) == {(1, "[{"), (2, "")}
