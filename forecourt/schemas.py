"""Schemas for the input tables and the tables written by the load jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_schema(*names: str) -> StructType:
    return schema(**dict.fromkeys(names, STRING))


# Listing schemas: raw scraped strings and parsed, typed columns.
CARD_TEXT_SCHEMA = _string_schema(
    "title",
    "price",
    "color",
    "model_year",
    "mileage",
    "fuel",
    "engine",
    "transmission",
    "city",
    "last_updated",
)
ADVERT_SCHEMA = schema(
    listing_id=BIGINT,
    title=STRING,
    price=DOUBLE,
    mileage=DOUBLE,
    fuel=STRING,
    engine=DOUBLE,
    transmission=STRING,
    city=STRING,
    last_updated=STRING,
    model_year=INT,
    date_posted=TIMESTAMP_NTZ,
)
PAGE_CARD_SCHEMA = schema(
    schema(
        page_id=BIGINT,
        card_no=INT,
        as_of=TIMESTAMP_NTZ,
        body_type=STRING,
        listing_id=STRING,
    ),
    CARD_TEXT_SCHEMA,
)
SNAPSHOT_CARD_SCHEMA = schema(
    schema(as_of=TIMESTAMP_NTZ, row_no=BIGINT, listing_id=BIGINT, body_type=STRING),
    CARD_TEXT_SCHEMA,
)
LISTING_SCHEMA = schema(ADVERT_SCHEMA, status=STRING, time_to_sell=DOUBLE)
RAW_MASTER_SCHEMA = schema(
    schema(listing_id=BIGINT), _string_schema(*LISTING_SCHEMA.names[1:])
)
COMPARISON_SCHEMA = schema(schema(as_of=TIMESTAMP_NTZ), LISTING_SCHEMA)
STORED_LISTING_SCHEMA = schema(
    LISTING_SCHEMA, cost_basis=DOUBLE, added_at=TIMESTAMP_NTZ
)

# A change in any of these columns creates a new version of the listing (SCD Type 2).
VERSIONED_COLUMNS = tuple(
    "title price mileage fuel engine transmission city model_year".split()
)
LISTING_VERSION_SCHEMA = schema(
    schema(
        listing_id=BIGINT,
        version_no=INT,
        valid_from=TIMESTAMP_NTZ,
        valid_to=TIMESTAMP_NTZ,
        ended_by=STRING,
    ),
    StructType([ADVERT_SCHEMA[name] for name in VERSIONED_COLUMNS]),
)

PUMP_PRICES_SCHEMA = schema(premier_euro_5=DOUBLE, hi_cetane_diesel_euro_5=DOUBLE)
FUEL_ARCHIVE_SCHEMA = schema(
    schema(row_no=BIGINT, effective_date=STRING), PUMP_PRICES_SCHEMA
)
FUEL_PRICE_SCHEMA = schema(schema(effective_date=DATE), PUMP_PRICES_SCHEMA)

PRODUCTION_FIGURE_SCHEMA = schema(
    year=INT, car_model=STRING, type=STRING, month=STRING, units=DOUBLE
)
PRODUCTION_SCHEMA = schema(
    schema(doc_id=BIGINT, grid_no=INT, row_no=INT, col_no=INT), PRODUCTION_FIGURE_SCHEMA
)
CURRENT_FIGURE_SCHEMA = schema(
    PRODUCTION_FIGURE_SCHEMA, doc_id=BIGINT, documents=BIGINT
)

REGISTRATION_SCHEMA = schema(
    file_id=BIGINT,
    line_no=INT,
    district=STRING,
    total=BIGINT,
    cars_jeeps_station_wagons=BIGINT,
    motorcycles_scooters=BIGINT,
    trucks=BIGINT,
    pickups_delivery_vans=BIGINT,
    buses_coaches=BIGINT,
    taxis=BIGINT,
    auto_rickshaws=BIGINT,
    tractors=BIGINT,
    other_vehicles=BIGINT,
)

INPUT_SCHEMAS = {
    "listing_snapshots": schema(SNAPSHOT_CARD_SCHEMA, landed_at=TIMESTAMP_NTZ),
    "crawl_runs": schema(as_of=TIMESTAMP_NTZ, finished_at=TIMESTAMP_NTZ),
    "listing_master": schema(schema(row_no=BIGINT), RAW_MASTER_SCHEMA),
    "used_cars": LISTING_SCHEMA,
    "result_pages": schema(
        page_id=BIGINT, as_of=TIMESTAMP_NTZ, url=STRING, body_type=STRING, html=STRING
    ),
    "model_pages": schema(page_id=BIGINT, url=STRING, body_type=STRING, html=STRING),
    "fuel_pages": schema(
        page_id=BIGINT,
        fetched_at=TIMESTAMP_NTZ,
        url=STRING,
        page_kind=STRING,
        html=STRING,
    ),
    "fuel_archive": FUEL_ARCHIVE_SCHEMA,
    "report_grids": schema(
        doc_id=BIGINT,
        doc_kind=STRING,
        published_at=TIMESTAMP_NTZ,
        grid_no=INT,
        grid_name=STRING,
        row_no=INT,
        cells=ArrayType(STRING),
    ),
    "portal_pages": schema(
        page_id=BIGINT, fetched_at=TIMESTAMP_NTZ, url=STRING, html=STRING
    ),
    "registration_files": schema(
        file_id=BIGINT, fetched_at=TIMESTAMP_NTZ, url=STRING, csv_text=STRING
    ),
}
