"""Source table schemas. All columns are nullable, and rows and keys may be duplicated."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_rule_schema(document_type: DataType) -> StructType:
    return _build_schema(
        id=STRING_TYPE,
        name=STRING_TYPE,
        entitytypeenum=STRING_TYPE,
        updatedat=TIMESTAMP_TYPE,
        location=document_type,
        locationtype=document_type,
        bookingtype=document_type,
        scholardistributionpercentage=DoubleType(),
        professionaldistributionpercentage=DoubleType(),
        hydradistributionpercentage=DoubleType(),
        coachingdistributionpercentage=DoubleType(),
    )


RULES_SCHEMA = _build_rule_schema(STRING_TYPE)
DECODED_RULES_SCHEMA = _build_rule_schema(
    ArrayType(_build_schema(label=STRING_TYPE, value=STRING_TYPE))
)
RULE_FEED_SCHEMA = _build_schema(
    line_id=LongType(), received_at=TIMESTAMP_TYPE, payload=STRING_TYPE
)
DENYLIST_SCHEMA = _build_schema(level=STRING_TYPE, name=STRING_TYPE)
RESIDENCES_SCHEMA = _build_schema(
    residence_name=STRING_TYPE,
    core_residence_name=STRING_TYPE,
    residence_category=STRING_TYPE,
    estate_gender=STRING_TYPE,
    room_count=IntegerType(),
    bed_count=IntegerType(),
    micromarket_id=STRING_TYPE,
)
RESIDENCE_CHANGES_SCHEMA = StructType(
    _build_schema(
        change_id=LongType(), changed_at=TIMESTAMP_TYPE, op=STRING_TYPE
    ).fields
    + RESIDENCES_SCHEMA.fields
)
MICROMARKETS_SCHEMA = _build_schema(
    uuid=STRING_TYPE, micromarket_name=STRING_TYPE, city_id=STRING_TYPE
)
CITIES_SCHEMA = _build_schema(uuid=STRING_TYPE, city_name=STRING_TYPE)

TABLE_SCHEMAS = {
    "allocation_rules": RULES_SCHEMA,
    "decoded_rules": DECODED_RULES_SCHEMA,
    "rule_feed": RULE_FEED_SCHEMA,
    "denylist": DENYLIST_SCHEMA,
    "residences": RESIDENCES_SCHEMA,
    "residence_changes": RESIDENCE_CHANGES_SCHEMA,
    "micromarkets": MICROMARKETS_SCHEMA,
    "cities": CITIES_SCHEMA,
}
