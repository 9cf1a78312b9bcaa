"""Tests for the strict JSON functions against Python's parser. The malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from lauter.functions import json as strict
from lauter.reports.landing_files import inferred_schema
from lauter.sources.json_files import read_json_lines, write_json_lines
from tests.helpers import NOON, make_df, collect_rows

SEED_TEXTS = [
    '[{"a": 1, "b": "x"}, {"a": null, "b": [1, {"c": "]"}]}, {}]',
    '[\n  {"a": "12", "b": "say \\"hi\\" \\\\", "\\"": true},\n  {"a": 1.5e3, "b": ""}\n]\n',
    '[{"a": " x", "b": "é🍺\\ud83c\\udf7a \\\\uD83C", "c": {"d": -0.25}}]',
    '[{"a": "The \\u0022Old\\u0022 Mill", "\\u0022 k": "\\\\u0022 \\\\\\u0022 ", "b": [1.50, -0]}]',
    "[]",
]
EDGE_CASE_TEXTS = [
    '[{"a": NaN}]',
    "[{'a': 1}]",
    "[{},]",
    "[{}][{}]",
    "[{}],[{}]",
    "[{}],[{}]]",
    "\ufeff[]",
]
EDGE_CASE_TEXTS += ['[{"a":1}],null]} junk', '[{}]],"x":[[{}]', "[{}]]}} junk"]
EDGE_CASE_TEXTS += ["[{1.5: 2}]", '[{"a": 01.5}]']


def generate_fuzzed_texts(count):
    rng = random.Random(3)
    for _ in range(count):
        text = rng.choice(SEED_TEXTS)
        position = rng.randrange(len(text) + 1)
        token = rng.choice(["", "", *'[]{}",:0 \t', "null", '"{}"'])
        yield text[:position] + token + text[position + rng.choice([0, 1, 1, 4, 99]) :]


def parse_object_array(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        value
        if type(value) is list and all(type(item) is dict for item in value)
        else None
    )


def evaluate(spark, texts, expression):
    df = make_df(spark, ({"text": text} for text in texts), "text string")
    return dict(df.select("text", expression).collect())


def test_accepts_valid_object_arrays_and_rejects_other_input(spark):
    texts = {
        *SEED_TEXTS,
        *EDGE_CASE_TEXTS,
        "",
        "null",
        "{}",
        *generate_fuzzed_texts(20_000),
    }
    counts = F.array(
        strict.count_objects("text"),
        F.array_size(strict.extract_object_fields("text", ["a"])),
        F.array_size(strict.extract_object_keys("text")),
        F.array_size(strict.extract_tagged_fields("text", ["b"])),
        F.array_size(strict.extract_tagged_maps("text")),
    )
    for text, actual in evaluate(spark, texts, counts).items():
        objects = parse_object_array(text)
        assert set(actual) == {None if objects is None else len(objects)}, text


def test_keys_and_strings_match_python_parser(spark):
    texts = {
        text
        for text in [*SEED_TEXTS, *generate_fuzzed_texts(20_000)]
        if parse_object_array(text)
    }

    def untag_entries(record):
        return F.transform(
            F.map_entries(record),
            lambda entry: F.array(
                strict.untag_string(entry["key"]), strict.untag_string(entry["value"])
            ),
        )

    def normalize_string(value):
        # Unpaired surrogates cannot be encoded in UTF-8.
        return value.encode(errors="replace").decode() if type(value) is str else None

    parsed = evaluate(
        spark, texts, F.transform(strict.extract_tagged_maps("text"), untag_entries)
    )
    for text, actual in parsed.items():
        expected = [
            {k: normalize_string(v) for k, v in obj.items()}
            for obj in parse_object_array(text)
        ]
        assert list(map(dict, actual)) == expected, text


def test_is_well_formed_accepts_any_single_json_value(spark):
    def is_valid_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    texts = {
        *EDGE_CASE_TEXTS,
        "",
        " ",
        "0",
        '"x"',
        "null",
        "true",
        "1 2",
        "nul",
        *generate_fuzzed_texts(5000),
    }
    assert evaluate(spark, texts, strict.is_well_formed("text")) == {
        t: is_valid_json(t) for t in texts
    }


def test_split_json_array_preserves_values_as_single_lines_with_unescaped_unicode(
    spark,
):
    for text, lines in evaluate(
        spark, SEED_TEXTS, strict.split_json_array("text")
    ).items():
        assert [json.loads(line) for line in lines] == json.loads(text)
        assert not any("\n" in line for line in lines)
        assert ("é🍺🍺" in "".join(lines)) == ("🍺" in text)


def test_tagged_values_preserve_json_type_and_content(spark):
    values = [None, "12", 12, "", " ", '" "', "[1]", [1], "{}", {}, "true", True, -1.5]
    json_types = {
        str: "string",
        list: "array",
        dict: "object",
        bool: "boolean",
        type(None): "null",
    }
    type_value_pairs = F.transform(
        strict.extract_tagged_fields("text", ["v"]),
        lambda record: F.array(
            strict.get_json_type(record["v"]), strict.untag_string(record["v"])
        ),
    )
    [actual] = evaluate(
        spark, [json.dumps([{"v": value} for value in values])], type_value_pairs
    ).values()
    assert actual == [
        [json_types.get(type(v), "number"), v if type(v) is str else None]
        for v in values
    ]


def test_parse_number_accepts_only_json_number_syntax(spark):
    valid_numbers = {"0": 0.0, "-1.50": -1.5, "1e-2": 0.01, "12": 12.0}
    invalid_numbers = [
        "",
        " 1",
        "1\n",
        "+1",
        ".5",
        "1.",
        "007",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
    ]
    actual = evaluate(
        spark, [*valid_numbers, *invalid_numbers], strict.parse_number(F.col("text"))
    )
    assert actual == valid_numbers | dict.fromkeys(invalid_numbers)


def test_timestamps_round_trip_with_microsecond_precision(spark, tmp_path):
    timestamp = NOON.replace(microsecond=123_456)
    row = {"zoned": timestamp, "local": timestamp.replace(tzinfo=None)}
    timestamps_df = make_df(spark, [row, {}], "zoned timestamp, local timestamp_ntz")
    write_json_lines(timestamps_df, str(tmp_path))
    assert collect_rows(
        read_json_lines(spark, str(tmp_path), timestamps_df.schema)
    ) == collect_rows(timestamps_df)


def test_schema_inference_is_case_sensitive_and_deduplicates_keys(spark):
    content = '[{"a": "x", "A": true, "a": 1, "q\\"": null}, {"a": 2}]'
    schema_df = inferred_schema(
        make_df(spark, [{"content": content}], "content string")
    )
    assert set(collect_rows(schema_df)) == {
        ("a", "bigint", 2, 0),
        ("A", "boolean", 1, 0),
        ('q"', "string", 1, 1),
    }
