"""Silver layer: the full SCD Type 2 user history, rebuilt from all bronze events."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.errors import DataError
from annalake.operators.history import (
    history_with_surrogate_keys,
    history_with_version_numbers,
    in_table_order,
    with_valid_to_as_text,
)
from annalake.operators.windows import SlicedRows, StagedRows, following
from annalake.plans.ingest import LAST_GLOB
from annalake.sources.events import (
    CONVERSIONS,
    METADATA_FIELDS,
    USER_FIELDS,
    KeyOrder,
    all_user_events,
    extract_event_columns,
    text_position,
)
from annalake.sources.tables import BRONZE_COLUMNS
from annalake.storage.lake import (
    BRONZE_TABLE,
    SILVER_TABLE,
    Lake,
    create_lake_from_data_dir,
)
from annalake.storage.layer import Commit, Figures, Part, Snapshot

log = logging.getLogger(__name__)

ATTRIBUTES = (
    *(name for name in USER_FIELDS if name != "_id"),
    *METADATA_FIELDS,
    "sort_keys",
    "sort_key_1",
    "sort_key_2",
)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")
SILVER_COLUMNS = ("surrogate_key", "_id", *ATTRIBUTES, *VALIDITY_COLUMNS)

DOCUMENT_HISTORY_TABLE = "document_history"

# Address fields omitted from the initial silver schema, mapped to their payload paths.
ADDRESS_DETAILS = {
    "street_name": "address.streetName",
    "building_number": "address.buildingNumber",
    "country_code": "address.country_code",
}

# Silver commit metadata keys: the source bronze version and the settings that persist across rebuilds.
BUILT_FROM = "users_built_from"
_KEY_ORDER = "users_key_order"
_ADDED_FIELDS = "users_added_fields"


class ParsedEvents:
    """Cache of typed bronze user events. Rebuilds that share an instance parse each bronze part only once.

    Events are staged in scratch storage until the `scratch_scope` in which the instance was created exits.
    """

    def __init__(self, spark: SparkSession):
        self._staged = StagedRows(spark)
        self._parts: tuple[Part, ...] = ()
        self._choices: tuple | None = None

    def catch_up(
        self,
        bronze: Snapshot,
        key_order: KeyOrder,
        attributes: Sequence[str],
        added_fields: Mapping[str, str],
    ) -> tuple[DataFrame, int]:
        """Return all user events in the bronze snapshot and their count.

        Parsing is incremental if bronze was only appended to and the settings are unchanged.
        Otherwise the cache is invalidated and all events are reparsed.
        """
        parts = bronze.table(BRONZE_TABLE).parts
        settings = (key_order, tuple(attributes), dict(added_fields))
        if settings != self._choices or parts[: len(self._parts)] != self._parts:
            self._staged.clear()
            self._parts, self._choices = (), settings
        unparsed = bronze.read(BRONZE_TABLE, parts[len(self._parts) :])
        events = self._staged.add(
            _parse_events(unparsed, key_order, attributes, added_fields)
        )
        self._parts = parts
        return events, self._staged.count


def rebuild_silver(
    lake: Lake,
    key_order: KeyOrder | None = None,
    strict: bool = False,
    attributes: Sequence[str] = ATTRIBUTES,
    parsed: ParsedEvents | None = None,
) -> Figures:
    """Overwrite silver with one version per bronze user event, sorted by `_id` and `surrogate_key`.

    Values that fail to cast become null and are counted; with `strict` they fail the run and leave the
    existing table unchanged. `key_order` defaults to that of the previous rebuild, or text order on the first run.
    With numeric order, sort keys are stored as numbers and each version also includes its event's `uuid`.
    Pass a subset of `attributes` to avoid parsing and storing unused columns.
    Pass the `parsed` cache from an earlier rebuild to read only the rows appended to bronze since then.
    """
    with lake.silver.commit() as commit:
        bronze = lake.bronze.snapshot()
        key_order = KeyOrder(key_order or commit.marks.get(_KEY_ORDER, KeyOrder.TEXT))
        commit.marks |= {BUILT_FROM: bronze.version, _KEY_ORDER: key_order.value}
        metrics = _replace_silver(commit, bronze, attributes, strict, parsed)
        commit.record(SILVER_TABLE, **metrics, glob=bronze.marks.get(LAST_GLOB))
        return metrics


def add_columns(lake: Lake, paths: Mapping[str, str]) -> Figures:
    """Add string columns to silver and backfill them for all versions. Later rebuilds retain them.

    `paths` maps each new column to its dotted path in the payload. Silver is rebuilt from the same bronze
    snapshot as before, which preserves its rows and keys and needs one shuffle and no join.
    """
    with lake.silver.commit() as commit:
        existing_columns = commit.read(SILVER_TABLE).columns
        if conflicts := sorted(
            {*existing_columns, *ATTRIBUTES, *BRONZE_COLUMNS, "position"} & paths.keys()
        ):
            raise ValueError(f"These column names are taken: {conflicts}.")
        commit.marks[_ADDED_FIELDS] = commit.marks.get(_ADDED_FIELDS, {}) | dict(paths)
        attributes = [name for name in existing_columns if name in ATTRIBUTES]
        metrics = _replace_silver(
            commit,
            lake.bronze.snapshot(commit.marks[BUILT_FROM]),
            attributes,
            strict=False,
        )
        return commit.record(
            SILVER_TABLE,
            rows_inserted=metrics["rows_inserted"],
            columns_added=",".join(paths),
        )


def rebuild_document_history(lake: Lake) -> None:
    """Rebuild the SCD Type 2 history of every collection in bronze, storing documents as JSON."""
    with lake.silver.commit() as commit:
        bronze = lake.bronze.read(BRONZE_TABLE).where(F.isnotnull("object"))
        events = extract_event_columns(
            bronze,
            "object",
            "_id",
            "position",
            "uuid",
            "payload",
            "is_deleted",
            "source_ts",
        )
        history = history_with_version_numbers(
            events.where(F.isnotnull("_id")), ["object", "_id"]
        )
        columns = (
            "object",
            "_id",
            "version_no",
            "uuid",
            "payload",
            "is_deleted",
            *VALIDITY_COLUMNS,
        )
        commit.replace(
            DOCUMENT_HISTORY_TABLE, history, divide_by=F.col("object"), columns=columns
        )
        for collection, row_count in (
            commit.read(DOCUMENT_HISTORY_TABLE).groupBy("object").count().collect()
        ):
            commit.record(
                DOCUMENT_HISTORY_TABLE, collection=collection, rows_inserted=row_count
            )


def read_collection_history(lake: Lake, collection: str) -> DataFrame:
    """Read the history of one collection, scanning only its partition."""
    silver = lake.silver.snapshot()
    return silver.read(
        DOCUMENT_HISTORY_TABLE, silver.division(DOCUMENT_HISTORY_TABLE, collection)
    )


def _parse_events(
    bronze_rows: DataFrame,
    key_order: KeyOrder,
    attributes: Sequence[str],
    added_fields: Mapping[str, str],
) -> DataFrame:
    comparison_columns = (
        {"text_position": text_position()} if key_order == KeyOrder.NUMERIC else {}
    )
    return all_user_events(
        bronze_rows.withColumns(comparison_columns),
        *dict.fromkeys(
            ["position", "source_ts", *attributes, "is_deleted", *comparison_columns]
        ),
        key_order=key_order,
        fields=USER_FIELDS | added_fields,
        flag_unconvertible=True,
    )


def _replace_silver(
    commit: Commit,
    bronze: Snapshot,
    attributes: Sequence[str],
    strict: bool,
    parsed: ParsedEvents | None = None,
) -> Figures:
    """Overwrite the silver table using the key order and added fields from the commit metadata."""
    key_order = KeyOrder(commit.marks[_KEY_ORDER])
    added_fields = commit.marks.get(_ADDED_FIELDS, {})
    is_numeric_order = key_order == KeyOrder.NUMERIC
    extra_columns = ["uuid", *added_fields] if is_numeric_order else [*added_fields]
    parsed = parsed or ParsedEvents(commit.layer.spark)
    events, event_count = parsed.catch_up(
        bronze, key_order, [*attributes, *extra_columns], added_fields
    )
    sorted_events = in_table_order(events, "_id", staged_count=event_count)
    error_flags = [
        f"unconvertible_{name}" for name in CONVERSIONS if name in attributes
    ]
    metrics = commit.replace(
        SILVER_TABLE,
        history_with_surrogate_keys(sorted_events, "_id"),
        measures={flag: F.count_if(flag) for flag in error_flags},
        columns=(
            "surrogate_key",
            "_id",
            *attributes,
            *VALIDITY_COLUMNS,
            *extra_columns,
        ),
    )
    if cast_failures := {flag: metrics[flag] for flag in error_flags if metrics[flag]}:
        if strict:
            raise DataError(f"Silver was not replaced: {cast_failures}.")
        log.warning("Silver holds nulls for %s.", cast_failures)
    if is_numeric_order:
        metrics["users_reordered"] = _count_users_with_order_mismatch(sorted_events)
    return {"rows_inserted": metrics.pop("rows"), **metrics}


def _count_users_with_order_mismatch(events: SlicedRows) -> int:
    """Count users whose events sort differently in text and numeric key order.

    Comparing adjacent events is enough: the orders differ if and only if some adjacent pair is inverted.
    """
    pairs = events.over(
        ["_no_key", "_id"], next_text_position=following(F.col("text_position"))
    ).rows
    return (
        pairs.where(F.col("next_text_position") < F.col("text_position"))
        .select("_id")
        .distinct()
        .count()
    )


def silver_users_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 user history from all bronze events and return the silver table."""
    lake = create_lake_from_data_dir(spark, data_dir)
    rebuild_silver(lake)
    return with_valid_to_as_text(lake.silver.read(SILVER_TABLE))


def silver_numeric_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver in true change-log order, comparing sort keys numerically, and return its main columns."""
    lake = create_lake_from_data_dir(spark, data_dir)
    rebuild_silver(lake, KeyOrder.NUMERIC)
    return with_valid_to_as_text(lake.silver.read(SILVER_TABLE)).select(
        "surrogate_key",
        "_id",
        "uuid",
        "sort_key_1",
        "sort_key_2",
        "email",
        "country",
        "is_deleted",
        *VALIDITY_COLUMNS,
    )


def silver_add_address_columns(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = ADDRESS_DETAILS
) -> DataFrame:
    """Build silver, backfill the remaining address fields and return the address of every version."""
    lake = create_lake_from_data_dir(spark, data_dir)
    rebuild_silver(lake)
    add_columns(lake, paths)
    return lake.silver.read(SILVER_TABLE).select(
        "surrogate_key", "_id", "valid_from", "street", "country", *paths
    )


def history_for_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history of every collection in the stream, with documents as JSON."""
    lake = create_lake_from_data_dir(spark, data_dir)
    rebuild_document_history(lake)
    return with_valid_to_as_text(lake.silver.read(DOCUMENT_HISTORY_TABLE))
