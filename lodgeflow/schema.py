"""Schemas for the listing document, the three datasets it is split into, and the update feeds.

The split is vertical: every dataset has one row per listing, and they join one-to-one on ``_id``.
Keys are strings, so ``007`` and ``7`` are different listings. Timestamps are timezone-naive UTC.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
WRAPPED_AMOUNT = StructType([StructField("$numberDecimal", TEXT)])


def build_struct_type(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, flat_names: Collection[str] | None) -> StructType:
    """Prune ``schema`` to ``_id`` and the given flattened column names; ``None`` keeps all."""
    if flat_names is None:
        return schema
    selected_fields = {}
    for field in schema:
        if field.name == "_id" or field.name in flat_names:
            selected_fields[field.name] = field.dataType
        elif isinstance(field.dataType, StructType):
            if nested_schema := prune_schema(field.dataType, flat_names):
                selected_fields[field.name] = nested_schema
    return build_struct_type(**selected_fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named top-level fields."""
    return StructType([schema[name] for name in names])


def with_wrapped_amounts(schema: StructType) -> StructType:
    """Return the storage form of ``schema``, with amounts as ``$numberDecimal`` string wrappers."""
    return build_struct_type(
        **{
            f.name: WRAPPED_AMOUNT if f.dataType == AMOUNT else f.dataType
            for f in schema
        }
    )


# The free-text fields that a host writes about a listing.
PROSE_FIELDS = (
    "summary",
    "space",
    "description",
    "neighborhood_overview",
    "notes",
    "transit",
    "access",
    "interaction",
    "house_rules",
)

# Flat attributes that identify a listing.
ELEMENTAL_SCHEMA = build_struct_type(
    _id=TEXT,
    listing_url=TEXT,
    name=TEXT,
    property_type=TEXT,
    room_type=TEXT,
    bed_type=TEXT,
)

# Slowly changing descriptive attributes.
DIMENSIONS_SCHEMA = build_struct_type(
    _id=TEXT,
    **dict.fromkeys(PROSE_FIELDS, TEXT),
    minimum_nights=TEXT,
    maximum_nights=TEXT,
    cancellation_policy=TEXT,
    amenities=ArrayType(TEXT),
    images=build_struct_type(picture_url=TEXT),
    host=build_struct_type(
        host_id=TEXT,
        host_name=TEXT,
        host_is_superhost=BOOLEAN,
        host_listings_count=INTEGER,
    ),
    address=build_struct_type(country=TEXT, market=TEXT),
)

# Measures that change over time.
FACTS_SCHEMA = build_struct_type(
    _id=TEXT,
    last_scraped=TIMESTAMP,
    calendar_last_scraped=TIMESTAMP,
    first_review=TIMESTAMP,
    last_review=TIMESTAMP,
    accommodates=INTEGER,
    bedrooms=INTEGER,
    beds=INTEGER,
    bathrooms=AMOUNT,
    number_of_reviews=INTEGER,
    price=AMOUNT,
    security_deposit=AMOUNT,
    cleaning_fee=AMOUNT,
    extra_people=AMOUNT,
    guests_included=AMOUNT,
    availability=build_struct_type(availability_365=INTEGER),
    review_scores=build_struct_type(review_scores_rating=INTEGER),
    reviews=ArrayType(
        build_struct_type(reviewer_id=TEXT, date=TIMESTAMP, comments=TEXT)
    ),
)

LISTING_SCHEMA = StructType(
    ELEMENTAL_SCHEMA.fields + DIMENSIONS_SCHEMA.fields[1:] + FACTS_SCHEMA.fields[1:]
)

DATASET_SCHEMAS = {
    "elemental": ELEMENTAL_SCHEMA,
    "dimensions": DIMENSIONS_SCHEMA,
    "facts": FACTS_SCHEMA,
}

DOCUMENT_LINES_SCHEMA = build_struct_type(doc_no=LONG, doc=TEXT)

EXPORT_FILES_SCHEMA = build_struct_type(
    file_id=LONG, batch_id=LONG, dataset=TEXT, body=TEXT
)

SCRAPES_SCHEMA = build_struct_type(
    scrape_id=LONG,
    listing_id=TEXT,
    last_scraped=TIMESTAMP,
    delisted=BOOLEAN,
    price=WRAPPED_AMOUNT,
    number_of_reviews=INTEGER,
    availability=FACTS_SCHEMA["availability"].dataType,
    review_scores=FACTS_SCHEMA["review_scores"].dataType,
    received_at=TIMESTAMP,
)

REVIEWS_SCHEMA = build_struct_type(
    review_id=LONG,
    listing_id=TEXT,
    reviewer_id=TEXT,
    review_date=TIMESTAMP,
    comments=TEXT,
    received_at=TIMESTAMP,
)
