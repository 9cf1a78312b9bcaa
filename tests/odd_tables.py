"""Small tables of edge-case rows for tests. All data, including the malformed JSON, is synthetic."""

import datetime as dt
import json
import math
import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from lauter import presets
from lauter.sources.pages import RESPONSE_SCHEMA
from tests.helpers import (
    NOON,
    PAIR_SCHEMA,
    SNAPSHOT_SCHEMA,
    arrow_table,
    change,
    make_crawl,
    day,
    make_listing,
    make_response,
)

_CHOICES = {
    "id": ["a", "a", "b", "c", "d", "A", "é", "", " ", None],
    "name": [
        "Alder Ales",
        "alder ale ",
        "Älder Ales",
        '"x"\\\n',
        "🍺",
        "ab",
        "",
        " ",
        None,
    ],
    "brewery_type": ["micro", " MICRO", "closed", "Planning", "", "  ", None],
    "address_1": ["1 Mill Road", "", None],
    "city": ["Lornby", "Lornby", "lornby ", "Öre", "o\u0308re", "", None],
    "state_province": ["North", "North", "", None],
    "postal_code": ["00123", "00123-4567", None],
    "country": [
        " teshMARK ",
        "Teshmark",
        "\tteshmark",
        "007",
        "halvor/TENNET",
        "50%",
        " ",
        None,
    ],
    "longitude": [
        10.5,
        10.501,
        14.0,
        180.0,
        -180.0,
        -179.99,
        181.0,
        0.0,
        -0.0,
        math.nan,
        None,
    ],
    "latitude": [50.25, 50.25, 50.251, 50.27, -90.0, 95.0, 0.0, math.nan, None],
    "phone": ["555-010-0199", "(555) 0100199", "0000000", "123456", "", None],
    "website_url": [
        "HTTP://www.a.example//",
        "a.example",
        "https://www./",
        "none",
        "",
        None,
    ],
}
_MALFORMED_BODIES = [
    "",
    "[",
    '[{"id": "cut"}, {"id"',
    '[{"id": "a"}] trailing',
    '[{"id": "a"}]]',
    '[{"id": "a"}, "{}"]',
    '[{"id": "a"}, null]',
    '[[{"id": "a"}]]',
    "[{'id': 'a'}]",
    '{"id": "a"}',
    "<html></html>",
    "0",
]


def write(output_dir, empty=False):
    rng = random.Random(7)
    extra_fields = StructType.fromDDL(
        "state string, tags array<string>, origin struct<channel: string, verified: boolean>"
    )
    tables = {
        "api_pages": (_make_responses(rng), RESPONSE_SCHEMA),
        "landing_files": (_make_files(rng), presets.LANDING_FILE_SCHEMA),
        "bronze_listings": (
            _make_bronze_rows(rng),
            StructType([*presets.RAW_LISTING_SCHEMA, *extra_fields]),
        ),
        "silver_listings": (_make_silver_rows(rng), presets.SILVER_LISTING_SCHEMA),
        "listing_snapshots": (_make_snapshots(rng), SNAPSHOT_SCHEMA),
        "listing_updates": (_make_updates(rng), presets.LISTING_UPDATE_SCHEMA),
        "reviewed_pairs": (_make_pairs(rng), PAIR_SCHEMA),
        "events": (
            _make_events(rng),
            "event_id long, user_id long, event_type string, value double",
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            arrow_table([] if empty else rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_raw_rows(rng, size):
    """Return random rows, then exact duplicates and near-duplicates with one field resampled."""
    rows = [
        {name: rng.choice(values) for name, values in _CHOICES.items()}
        for _ in range(size)
    ]
    near_duplicates = [
        {**row, name: rng.choice(_CHOICES[name])}
        for row, name in zip(rows, rng.choices(list(_CHOICES), k=size))
    ]
    return [*rows, *rows[::3], *near_duplicates, {}]


def _make_body(rng, size, **json_options):
    rows_without_nan = [
        {k: v for k, v in row.items() if v == v} for row in _make_raw_rows(rng, size)
    ]
    return json.dumps(rows_without_nan, **json_options)


def _make_responses(rng):
    def make_valid_body():
        return _make_body(rng, 2, ensure_ascii=rng.random() < 0.5)

    rows = [
        *make_crawl(
            make_valid_body(),
            make_valid_body(),
            "[]",
            (make_valid_body(), 500),
            feed_id=1,
        ),
        *make_crawl(make_valid_body(), (None, None), feed_id=1, run_date=day(3)),
        *make_crawl(make_valid_body(), " { }\n", feed_id=1, run_date=day(4), attempt=7),
        *make_crawl(make_valid_body(), ..., make_valid_body(), "[]", feed_id=2),
        *make_crawl(..., make_valid_body(), "[]", feed_id=2, attempt=2),
        *make_crawl(make_valid_body(), ("[]", 503), feed_id=2, run_date=day(2)),
        make_response(2, "null", feed_id=2, run_date=day(2)),
        *make_crawl("[]", make_valid_body(), "[]", feed_id=3),
        *make_crawl(make_valid_body(), "[]", feed_id=4),
        make_response(1, "", 429, feed_id=4),
        *make_crawl(
            '[{"id": 7}, {"id": "7"}, {"id": true}]',
            '[{"id": 7, "x": {}}]',
            "[]",
            feed_id=5,
        ),
        make_response(0, make_valid_body(), feed_id=5),
        make_response(0, make_valid_body(), feed_id=6),
        *make_crawl(make_valid_body(), (None, 200), feed_id=7),
    ]
    for feed_id, body in enumerate(_MALFORMED_BODIES, 10):
        rows += make_crawl(make_valid_body(), body, "[]", feed_id=feed_id)
    return rows + rows[::4]


def _make_files(rng):
    schema_drift_rows = [
        {
            "id": 12,
            "phone": 5550100,
            "longitude": "1.5",
            "latitude": "1,5",
            "taps": 2**63,
        },
        {
            "id": "12",
            "phone": "5550100",
            "longitude": 1.5,
            "latitude": "1,5",
            "taps": "",
        },
        {
            "name": True,
            "city": ["x"],
            "longitude": "",
            "latitude": " 2",
            "taps": -1,
            "open": False,
        },
        {
            "longitude": 3,
            "latitude": "NaN",
            "rating": 1,
            "big": 10**38,
            "a.b": None,
            "tags": [],
        },
        {
            "longitude": [1],
            "latitude": "-1e1",
            "rating": 1.0,
            "origin": {"by": 1},
            "taps": None,
        },
    ]
    contents = [
        _make_body(rng, 4, indent=2),
        _make_body(rng, 3),
        json.dumps(schema_drift_rows),
        " [ ] ",
        "[{}]",
    ]
    contents += [
        contents[0],
        json.dumps([dict.fromkeys(presets.LISTING_FIELDS)]),
        *_MALFORMED_BODIES,
    ]
    return [
        {
            "file_id": file_id,
            "written_at": NOON + dt.timedelta(hours=6 * file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _make_bronze_rows(rng):
    tags = [None, [], ["b", "a", None]]
    origins = [None, {}, {"channel": "owner", "verified": True}]
    rows = _make_raw_rows(rng, 60)
    return [
        {**row, "tags": rng.choice(tags), "origin": rng.choice(origins)} for row in rows
    ]


def _make_silver_rows(rng):
    countries = ["Teshmark", "Teshmark", "007", "Halvor/tennet", "\tteshmark", ""]
    rows = []
    for raw_row in _make_raw_rows(rng, 150):
        non_null_fields = {
            name: value for name, value in raw_row.items() if value is not None
        }
        id_brewery = non_null_fields.pop("id", "") * rng.randint(1, 9)
        rows.append(
            make_listing(
                id_brewery, **{**non_null_fields, "country": rng.choice(countries)}
            )
        )
    return rows + rows[::5]


def _make_snapshots(rng):
    rows = _make_raw_rows(rng, 16)
    rows = [
        {**row, "id": row.get("id") and row["id"] * (n % 4)}
        for n, row in enumerate(rows)
    ]
    dates = [day(1), day(2), day(4), day(5), day(9)]
    return [
        {**row, "snapshot_date": d} for d in dates for row in rows if rng.random() < 0.7
    ]


def _make_updates(rng):
    rows = [
        change(
            i,
            (row.pop("id", None) or "") * rng.randint(1, 3) or rng.choice(["", None]),
            rng.choice([None, 1, 2]),
            rng.random() < 0.3,
            **row,
        )
        for i, row in enumerate(map(dict, _make_raw_rows(rng, 20)))
    ]
    return rows + rows[::3]


def _make_pairs(rng):
    ids = ["a", "aa", "b", "bb", "ccc", "é", "", "gone"]
    return [
        {"pair_id": n, "id_a": a, "id_b": b, "is_same": rng.choice([True, False, None])}
        for n, (a, b) in enumerate((a, b) for a in ids for b in ids)
    ]


def _make_events(rng):
    choices = {
        "event_id": [1, 2, 2**62],
        "user_id": [1, None],
        "event_type": ["view", " VIEW", "007", "", None],
        "value": [1.0, 0.0, math.nan, math.inf, None],
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(200)
    ]
