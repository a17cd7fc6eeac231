"""Explicit schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    # The bronze table: one row per ingested change event. The last five columns hold JSON.
    "users_cdc": _build_schema(
        uuid=_STRING,
        read_ts=_TIMESTAMP,
        source_ts=_TIMESTAMP,
        object=_STRING,
        read_method=_STRING,
        stream_name=_STRING,
        sort_keys=_STRING,
        source_metadata=_STRING,
        payload=_STRING,
        update_description=_STRING,
        raw_json=_STRING,
    ),
    # An archive of the landing zone: one row per line of a landed file.
    "cdc_lines": _build_schema(
        file_path=_STRING, line_no=LongType(), landed_at=_TIMESTAMP, line_text=_STRING
    ),
    # A full export of the source collection: one row per user.
    "users_export": _build_schema(
        _id=_STRING,
        firstname=_STRING,
        lastname=_STRING,
        email=_STRING,
        phone=_STRING,
        birthday=_STRING,
        gender=_STRING,
        address=_build_schema(
            street=_STRING,
            street_name=_STRING,
            building_number=_STRING,
            city=_STRING,
            zipcode=_STRING,
            country=_STRING,
            country_code=_STRING,
            latitude=DoubleType(),
            longitude=DoubleType(),
        ),
        website=_STRING,
        image=_STRING,
        exported_at=_TIMESTAMP,
    ),
    # A fact table that references users: one row per delivered login record.
    "user_logins": _build_schema(
        login_id=LongType(), user_id=_STRING, login_ts=_TIMESTAMP, channel=_STRING
    ),
    # The run log of the per-minute ingest job: one row per attempt.
    "ingest_runs": _build_schema(
        attempt_id=LongType(),
        logical_minute=_TIMESTAMP,
        try_number=IntegerType(),
        run_state=_STRING,
        started_at=_TIMESTAMP,
        ended_at=_TIMESTAMP,
    ),
}

BRONZE_COLUMNS = tuple(SCHEMAS["users_cdc"].fieldNames())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table from `data_dir`."""
    return read_table(spark, data_dir, "users_cdc")
