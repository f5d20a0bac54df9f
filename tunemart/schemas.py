"""Explicit schemas for the input records. Nothing in the library relies on schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
WHOLE_DECIMAL = DecimalType(18, 0)
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(*base_fields: StructField, **field_types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the keyword fields, preserving argument order."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in field_types.items()),
        ]
    )


# Raw activity record schema, with field names as they appear in the JSON files.
LOG_KEYS = columns(
    artist=TEXT,
    auth=TEXT,
    firstName=TEXT,
    gender=TEXT,
    itemInSession=INT,
    lastName=TEXT,
    length=DOUBLE,
    level=TEXT,
    location=TEXT,
    method=TEXT,
    page=TEXT,
    registration=DOUBLE,
    sessionId=BIGINT,
    song=TEXT,
    status=INT,
    ts=BIGINT,
    userAgent=TEXT,
    userId=TEXT,
)

# Parsed activity records have lowercase column names and a numeric user id.
LOG_RECORD = columns(
    **{
        field.name.lower(): BIGINT if field.name == "userId" else field.dataType
        for field in LOG_KEYS
    }
)

# Raw and parsed song records share the same schema.
SONG_RECORD = columns(
    num_songs=INT,
    artist_id=TEXT,
    artist_name=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    artist_location=TEXT,
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    year=INT,
)

USER = columns(userid=BIGINT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT)

LOG_FIELDS = tuple(LOG_RECORD.names)
SONG_FIELDS = tuple(SONG_RECORD.names)
