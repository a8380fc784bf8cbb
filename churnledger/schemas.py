"""Schema definitions for the input and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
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
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``. Repeating a name overrides its type."""
    column_types = {
        field.name: field.dataType for base in bases for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CUSTOMERS = schema(
    customer_id=STRING,
    gender=STRING,
    senior_citizen=INT,
    partner=STRING,
    dependents=STRING,
    tenure=INT,
    contract=STRING,
    payment_method=STRING,
    monthly_charges=DOUBLE,
    total_charges=DOUBLE,
    churn=STRING,
)
USAGE = schema(
    customer_id=STRING,
    event_date=DATE,
    data_usage_mb=DOUBLE,
    voice_minutes=DOUBLE,
    sms_count=BIGINT,
    is_billing_event=BOOLEAN,
    days_to_pay=DOUBLE,
)
SNAPSHOTS = schema(
    as_of_date=DATE,
    customer_id=STRING,
    avg_data_usage_mb_30d=DOUBLE,
    avg_voice_minutes_30d=DOUBLE,
    billing_events_90d=BIGINT,
    avg_days_to_pay_90d=DOUBLE,
    late_payment_count_90d=BIGINT,
)
SCORES = schema(as_of_date=DATE, customer_id=STRING, label_name=STRING, score=DOUBLE)

FILE_LINES = schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
REJECTED_LINES = schema(FILE_LINES, reason=STRING)

FEED = schema(schema(feed_id=BIGINT, received_at=TIMESTAMP), USAGE)
QUARANTINE = schema(FEED, verdict=STRING)

# Raw input schemas, before the data is conformed.
SUBSCRIBERS = schema(CUSTOMERS, total_charges=STRING)
USAGE_EXPORT = schema(USAGE, event_date=TIMESTAMP)
FEED_EXPORT = schema(FEED, event_date=TIMESTAMP)
SCORE_LOG = schema(
    score_id=BIGINT,
    customer_id=STRING,
    label_name=STRING,
    model_version=STRING,
    as_of_date=DATE,
    score=DOUBLE,
)
REPLY = schema(
    error=STRING,
    stop_reason=STRING,
    content=ArrayType(schema(type=STRING, text=STRING)),
)
RESPONSES = schema(schema(response_id=BIGINT, as_of_date=DATE), REPLY)
CHECKS = schema(
    check_id=BIGINT,
    check_name=STRING,
    sql_text=STRING,
    critical=BOOLEAN,
    description=STRING,
    min_value=DOUBLE,
)
SCORECARD_TERMS = schema(
    term_id=BIGINT, label_name=STRING, input_name=STRING, category=STRING, weight=DOUBLE
)
