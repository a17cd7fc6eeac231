"""Data subject access requests (DSARs): all records stored about a person, in chronological order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.ordering import nulls_last
from annalake.operators.picks import first_per_key
from annalake.operators.windows import row_number, with_windows
from annalake.sources.events import extract_event_columns
from annalake.sources.tables import read_table
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir

DOSSIER_TABLE = "access_dossiers"

_OWNER_FIELDS = {"user_id": "user_id", "_id": "_id"}
_WHOLE_ROW = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_dossiers(
    bronze: DataFrame, export: DataFrame, logins: DataFrame
) -> DataFrame:
    """Return each person's distinct events, exported documents and logins, numbered by timestamp with nulls last.

    Events from every collection are attributed to the document's `user_id`, falling back to its `_id`.
    """

    def to_records(
        df: DataFrame,
        source: str,
        owner: Column,
        id_col: str,
        ts_col: str,
        content: Column,
    ) -> DataFrame:
        projected = df.select(
            owner, F.lit(source), F.col(id_col).cast("string"), ts_col, content
        )
        return projected.toDF(
            "person_id", "source", "record_id", "recorded_at", "content"
        )

    deliveries = bronze.select("uuid", "read_ts", "source_ts", "payload", "raw_json")
    deduplicated = first_per_key(deliveries, ["uuid"], nulls_last("read_ts"))
    events = extract_event_columns(
        deduplicated,
        *_OWNER_FIELDS,
        "uuid",
        "source_ts",
        "raw_json",
        fields=_OWNER_FIELDS
    )
    row_json = F.to_json(F.struct("*"), _WHOLE_ROW)
    records = (
        to_records(
            events,
            "users_cdc",
            F.coalesce(*_OWNER_FIELDS),
            "uuid",
            "source_ts",
            F.col("raw_json"),
        )
        .union(
            to_records(
                export, "users_export", F.col("_id"), "_id", "exported_at", row_json
            )
        )
        .union(
            to_records(
                logins.distinct(),
                "user_logins",
                F.col("user_id"),
                "login_id",
                "login_ts",
                row_json,
            )
        )
        .where(F.isnotnull("person_id"))
        .withColumn("undated", F.isnull("recorded_at"))
    )
    order_by = ["undated", "recorded_at", "source", "record_id"]
    numbered = with_windows(records, ["person_id"], order_by, record_no=row_number())
    return numbered.select(
        "person_id", "record_no", "source", "record_id", "recorded_at", "content"
    )


def publish_dossiers(lake: Lake, export: DataFrame, logins: DataFrame) -> DataFrame:
    """Overwrite and return the dossier table, sorted by person. It contains PII, so it is stored in silver."""
    return lake.silver.publish(
        DOSSIER_TABLE, build_dossiers(lake.bronze.read(BRONZE_TABLE), export, logins)
    )


def read_dossier(lake: Lake, person_id: str) -> DataFrame:
    """Read one person's published records, ordered by `record_no`."""
    return (
        lake.silver.read(DOSSIER_TABLE)
        .where(F.col("person_id") == person_id)
        .orderBy("record_no")
    )


def user_access_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a DSAR dossier for each person from their events, exported document and logins."""
    export, logins = (
        read_table(spark, data_dir, name) for name in ("users_export", "user_logins")
    )
    return publish_dossiers(create_lake_from_data_dir(spark, data_dir), export, logins)
