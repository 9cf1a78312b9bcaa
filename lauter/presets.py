"""Predefined table specifications and brewery table schemas."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lauter.spec import TableSpec

# Source fields of a brewery listing, in Silver column order.
LISTING_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "street",
)
LISTING_ID = "id_brewery"
COORDINATES = ("longitude", "latitude")
TEXT_FIELDS = tuple(name for name in LISTING_FIELDS if name not in COORDINATES)
LOCATION = ("country", "state_province", "city")

LISTINGS = TableSpec(
    columns={name: LISTING_ID if name == "id" else name for name in LISTING_FIELDS},
    group_keys=(*LOCATION, "brewery_type"),
    count_name="total_breweries",
    partition_source="country",
    partition_column="country_value",
    number_fills=dict.fromkeys(COORDINATES, 0.0),
    tidied=("country",),
    text_fields=TEXT_FIELDS,
)

EVENTS = TableSpec(
    columns={
        "event_id": "id_event",
        "user_id": "user_id",
        "event_type": "kind",
        "value": "value",
    },
    group_keys=("kind", "user_id"),
    count_name="total_events",
    partition_source="kind",
    partition_column="kind_value",
    number_fills={"value": 0.0},
    tidied=("kind",),
    raw_types={
        "event_id": "bigint",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
)

RAW_LISTING_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in COORDINATES else StringType())
        for name in LISTING_FIELDS
    ]
)
SILVER_LISTING_SCHEMA = StructType(
    [
        StructField(LISTINGS.columns[field.name], field.dataType)
        for field in RAW_LISTING_SCHEMA
    ]
)
LISTING_UPDATE_SCHEMA = ", ".join(
    [
        "update_id bigint, changed_at timestamp, logged_at timestamp, is_deleted boolean",
        *(
            f"{field.name} {field.dataType.simpleString()}"
            for field in RAW_LISTING_SCHEMA
        ),
    ]
)
LANDING_FILE_SCHEMA = "file_id bigint, written_at timestamp, content string"
