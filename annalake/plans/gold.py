"""Gold layer: user history with PII dropped or generalised."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.defaults import REFERENCE_DATE
from annalake.errors import DataError
from annalake.functions.generalise import age_group, email_domain
from annalake.functions.ordering import differs
from annalake.operators.history import is_live, with_valid_to_as_text
from annalake.operators.slices import split_evenly
from annalake.operators.windows import (
    SlicedRows,
    following,
    key_count,
    preceding,
    row_number,
)
from annalake.plans.silver import rebuild_silver
from annalake.sources.events import user_events
from annalake.storage.lake import (
    BRONZE_TABLE,
    GOLD_TABLE,
    SILVER_TABLE,
    Lake,
    create_lake_from_data_dir,
)
from annalake.storage.layer import Commit, Figures, Snapshot

# Column allowlist for gold, so that columns added to silver do not leak into it.
SHARED_COLUMNS = (
    "_id",
    "email_domain",
    "age_group",
    "country",
    "valid_from",
    "valid_to",
    "is_current",
    "is_deleted",
)
GOLD_COLUMNS = ("surrogate_key", *SHARED_COLUMNS)
# The silver attributes that gold is derived from.
_REQUIRED_ATTRIBUTES = ("email", "birthday", "country", "is_deleted")

COLLAPSED_TABLE = "users_without_pii_collapsed"

# Gold commit metadata keys: the source silver version, the reference year for ages, and the view name.
SOURCE_VERSION_KEY = "gold_built_from"
REFERENCE_YEAR_KEY = "gold_ages_in"
_VIEW_KEY = "gold_view"


def without_personal_data(history_df: DataFrame, year: int, *keys: str) -> DataFrame:
    """Select `keys` and the shareable columns, with age groups based on the age reached during `year`."""
    generalised_columns = {
        "email_domain": email_domain("email"),
        "age_group": age_group("birthday", year),
    }
    return history_df.withColumns(generalised_columns).select(*keys, *SHARED_COLUMNS)


def check_gold_columns(gold_df: DataFrame) -> None:
    """Raise `DataError` unless the columns exactly match `GOLD_COLUMNS`."""
    if tuple(gold_df.columns) != GOLD_COLUMNS:
        raise DataError(
            f"Gold must have the columns {GOLD_COLUMNS}, but has {tuple(gold_df.columns)}."
        )


def reference_year(reference_date: date | None) -> int:
    """Return the year used to calculate ages, defaulting to the current UTC year."""
    return (reference_date or datetime.now(timezone.utc)).year


def rebuild_gold(lake: Lake, reference_date: date | None = None) -> Figures:
    """Rebuild gold from the published silver table. Ages use the year of `reference_date`, which defaults to today."""
    with lake.gold.commit() as commit:
        silver = lake.silver.snapshot()
        commit.marks[SOURCE_VERSION_KEY] = silver.version
        metrics = commit.record(
            GOLD_TABLE,
            rows_inserted=_replace_gold(commit, silver, reference_year(reference_date)),
        )
    _replace_view(commit)
    return metrics


def register_gold_view(lake: Lake, view: str) -> None:
    """Register a catalog view so other tools can query gold by a stable name. Every later rebuild replaces it."""
    with lake.gold.commit() as commit:
        commit.marks[_VIEW_KEY] = view
        _replace_view(commit)


def rebuild_collapsed(lake: Lake, reference_date: date | None = None) -> DataFrame:
    """Rebuild and return the collapsed history, which merges consecutive versions with identical gold attributes."""
    collapsed_df = collapse_unchanged(
        lake.bronze.read(BRONZE_TABLE), reference_year(reference_date)
    )
    return lake.gold.publish(COLLAPSED_TABLE, collapsed_df)


def roll_over_ages(lake: Lake, year: int) -> DataFrame:
    """Recompute gold's age groups for `year`, and return the changed rows with their old and new groups.

    Gold has no birthdays, so it is recomputed from the silver version it was built from.
    """
    with lake.gold.commit() as commit:
        silver = lake.silver.snapshot(commit.marks[SOURCE_VERSION_KEY])
        old_group = age_group("birthday", commit.marks[REFERENCE_YEAR_KEY])
        new_group = age_group("birthday", year)
        age_groups = old_group.alias("old_age_group"), new_group.alias("new_age_group")
        changed_df = (
            silver.read(SILVER_TABLE)
            .where(old_group != new_group)
            .select("surrogate_key", "_id", *age_groups)
        )
        _replace_gold(commit, silver, year)
        commit.record(GOLD_TABLE, rows_updated=changed_df.count(), year=year)
    _replace_view(commit)
    return changed_df


def collapse_unchanged(bronze_df: DataFrame, year: int) -> DataFrame:
    """Collapse each run of a user's consecutive events with identical gold attributes into one row."""
    tracked_columns = ("email_domain", "age_group", "country", "is_deleted")
    events_df = user_events(
        bronze_df,
        "position",
        "source_ts",
        "email_domain",
        "birthday",
        "country",
        "is_deleted",
    )
    events_df = events_df.withColumn("age_group", age_group("birthday", year)).drop(
        "birthday"
    )
    runs_df = (
        SlicedRows.sorted_by(events_df, ["_id", "position"])
        .over(
            ["_id"],
            event_no=row_number(),
            user_events=key_count(),
            before=preceding(F.struct(*tracked_columns)),
        )
        .where(differs(F.col("before"), F.struct(*tracked_columns)))
        .over(
            ["_id"],
            version_no=row_number(),
            next_run=following(F.struct("event_no", "source_ts")),
        )
        .rows
    )
    return runs_df.select(
        "_id",
        "version_no",
        *tracked_columns,
        (
            F.coalesce("next_run.event_no", F.col("user_events") + 1)
            - F.col("event_no")
        ).alias("events"),
        F.col("source_ts").alias("valid_from"),
        F.col("next_run.source_ts").alias("valid_to"),
        (F.isnull("next_run") & is_live()).alias("is_current"),
    )


def build_standalone_gold(
    lake: Lake, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Build and return gold in a dedicated lake, rebuilding silver with only the attributes that gold needs."""
    rebuild_silver(lake, attributes=_REQUIRED_ATTRIBUTES)
    rebuild_gold(lake, reference_date)
    return lake.gold.read(GOLD_TABLE)


def _replace_gold(commit: Commit, silver: Snapshot, year: int) -> int:
    gold_df = without_personal_data(silver.read(SILVER_TABLE), year, "surrogate_key")
    check_gold_columns(gold_df)
    commit.marks[REFERENCE_YEAR_KEY] = year
    # A task may read several non-adjacent silver files, so repartition to restore contiguous key ranges.
    partitioned_df = split_evenly(
        gold_df, F.col("surrogate_key") - 1, silver.table(SILVER_TABLE).rows
    )
    return commit.replace(
        GOLD_TABLE, partitioned_df.sortWithinPartitions("surrogate_key")
    )["rows"]


def _replace_view(gold: Snapshot) -> None:
    def quote(identifier: str) -> str:
        return f"`{identifier.replace('`', '``')}`"

    if view := gold.marks.get(_VIEW_KEY):
        typed_nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in gold.read(GOLD_TABLE).dtypes
        )
        scans = [
            f"SELECT * FROM parquet.{quote(gold.layer.locate(part))}"
            for part in gold.table(GOLD_TABLE).parts
        ]
        query = " UNION ALL ".join(scans) or f"SELECT {typed_nulls} WHERE false"
        gold.layer.spark.sql(
            f"CREATE OR REPLACE VIEW {'.'.join(map(quote, view.split('.')))} AS {query}"
        )


def gold_users_rebuild(
    spark: SparkSession, data_dir: str, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Rebuild silver, then rebuild and return gold, the user history without PII."""
    lake = create_lake_from_data_dir(spark, data_dir)
    rebuild_silver(lake)
    rebuild_gold(lake, reference_date)
    return with_valid_to_as_text(lake.gold.read(GOLD_TABLE))


def gold_age_group_rollover(
    spark: SparkSession, data_dir: str, built_on: date = REFERENCE_DATE
) -> DataFrame:
    """Build gold as of `built_on`, roll it over to the next year, and return the rows whose age group changed."""
    lake = create_lake_from_data_dir(spark, data_dir)
    rebuild_silver(lake)
    rebuild_gold(lake, built_on)
    return roll_over_ages(lake, built_on.year + 1)


def gold_collapse_unchanged(
    spark: SparkSession, data_dir: str, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Merge consecutive versions with identical gold attributes, and return the collapsed history."""
    return rebuild_collapsed(create_lake_from_data_dir(spark, data_dir), reference_date)
