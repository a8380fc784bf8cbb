"""Readers for daily usage and billing data: the Parquet export and the feed of later deliveries."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from churnledger import schemas
from churnledger.functions.numbers import nan_to_null
from churnledger.runtime import create_isolated_session

_TIME_COLUMNS = ("event_date", "received_at")


def _cast_field(field: StructField) -> Column:
    value = col(field.name).cast(field.dataType)
    return (nan_to_null(value) if field.dataType == schemas.DOUBLE else value).alias(
        field.name
    )


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    input_columns = {name.lower() for name in df.columns}
    if missing_columns := [name for name in schema.names if name not in input_columns]:
        raise ValueError(
            f"the usage rows lack these columns: {', '.join(missing_columns)}"
        )
    return df.select(*map(_cast_field, schema))


def conform_usage(df: DataFrame) -> DataFrame:
    """Select the seven usage columns, casting ``event_date`` to a date and replacing NaN with null.

    Every operator that takes usage data expects this format. No rows are dropped.
    """
    return _conform(df, schemas.USAGE)


def conform_feed(df: DataFrame) -> DataFrame:
    """Conform feed rows as in ``conform_usage``, also keeping ``feed_id`` and ``received_at``."""
    return _conform(df, schemas.FEED)


def read_usage_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export using its own schema, raising ``ValueError`` if a usage column is missing."""
    return conform_usage(_read_export(spark, path))


def read_feed_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export using its own schema, raising ``ValueError`` if a feed column is missing."""
    return conform_feed(_read_export(spark, path))


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
    # pandas writes nanosecond timestamps, which Spark can only read as longs, and only with a session setting.
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    export_df = session.read.parquet(path)
    for name, data_type in export_df.dtypes:
        if name.lower() in _TIME_COLUMNS and data_type == "bigint":
            epoch_offset = (
                f"INTERVAL 1 MICROSECOND * (({name} - pmod({name}, 1000)) div 1000)"
            )
            export_df = export_df.withColumn(
                name, expr(f"TIMESTAMP_NTZ '1970-01-01' + {epoch_offset}")
            )
    return export_df
