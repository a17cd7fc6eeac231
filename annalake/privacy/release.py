"""Data release controls: PII leak detection in gold, small-group suppression and user-level sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.defaults import REFERENCE_DATE
from annalake.functions.generalise import age_group
from annalake.operators.windows import SlicedRows, key_count
from annalake.plans.gold import check_gold_columns
from annalake.plans.refresh import refresh
from annalake.sources.events import active_users, all_user_events, user_events
from annalake.sources.tables import SCHEMAS, read_bronze
from annalake.storage.lake import (
    BRONZE_TABLE,
    GOLD_TABLE,
    Lake,
    create_lake_from_data_dir,
    create_scratch_lake,
)
from annalake.storage.layer import Layer
from annalake.storage.scratch import stage

RELEASED_TABLE = "released_users"

_GOLD_FREE_TEXT_COLUMNS = ("email_domain", "country")
_PII_FIELDS = ("firstname", "lastname", "email", "phone", "street")
# Shorter values cause false positives in substring matching.
_MIN_PII_LENGTH = 4


def find_pii_leaks(bronze: DataFrame) -> DataFrame:
    """Find events whose free-text gold columns contain the event's own PII. The output omits the leaked values."""
    events = all_user_events(
        bronze, "uuid", "read_ts", *_GOLD_FREE_TEXT_COLUMNS, *_PII_FIELDS
    )
    findings = [
        F.when(
            F.col(column).contains(F.col(field)) & (F.length(field) >= _MIN_PII_LENGTH),
            F.struct(
                F.lit(column).alias("gold_column"), F.lit(field).alias("personal_field")
            ),
        )
        for column in _GOLD_FREE_TEXT_COLUMNS
        for field in _PII_FIELDS
    ]
    return events.select(
        "uuid", "read_ts", F.inline(F.array_compact(F.array(*findings))), "_id"
    ).distinct()


def audit_gold(gold: Layer, bronze: DataFrame) -> DataFrame:
    """Validate the gold schema and return the result of `find_pii_leaks` for the given events.

    Raise `DataError` if the published gold table or its Parquet files have unexpected columns.
    """
    snapshot = gold.snapshot()
    check_gold_columns(snapshot.read(GOLD_TABLE))
    if paths := [gold.locate(part) for part in snapshot.table(GOLD_TABLE).parts]:
        check_gold_columns(gold.spark.read.parquet(*paths, mergeSchema=True))
    return find_pii_leaks(bronze)


def suppress_small_groups(users: DataFrame, min_size: int = 5) -> DataFrame:
    """Suppress quasi-identifiers for groups of fewer than `min_size` users (k-anonymity).

    `level` 0 retains email domain, age group and country; level 1 nulls the domain; level 2 nulls all three.
    """
    is_small_group = F.col("alike") < min_size
    with_group_sizes = (
        SlicedRows.sorted_by(users, ["age_group", "country", "email_domain"])
        .over(["age_group", "country", "email_domain"], alike=key_count())
        .then()
        .over(["age_group", "country"], alike_without_domain=key_count(is_small_group))
        .rows
    )
    level = (
        F.when(~is_small_group, 0)
        .when(F.col("alike_without_domain") >= min_size, 1)
        .otherwise(2)
    )
    return with_group_sizes.select(
        "_id",
        F.when(level < 1, F.col("email_domain")).alias("email_domain"),
        F.when(level < 2, F.col("age_group")).alias("age_group"),
        F.when(level < 2, F.col("country")).alias("country"),
        level.alias("level"),
    )


def release_active_users(
    lake: Lake, reference_date: date, min_size: int = 5
) -> DataFrame:
    """Publish generalised active users without `_id`. The returned DataFrame retains `_id` for data owners."""
    users = active_users(
        lake.bronze.read(BRONZE_TABLE), "email_domain", "birthday", "country"
    )
    with_age_group = users.withColumn(
        "age_group", age_group("birthday", reference_date.year)
    ).drop("birthday")
    generalised = stage(suppress_small_groups(with_age_group, min_size))
    # Sort by the released columns so that row order does not leak the suppressed values.
    released = generalised.drop("_id")
    lake.gold.publish(RELEASED_TABLE, released.sortWithinPartitions(*released.columns))
    return generalised


def sample_users(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all events for a fraction of users, sampled deterministically by hashing `_id` and the seed."""
    normalised_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id"), 11) / 2**53
    return events.where(normalised_hash < fraction)


def gold_pii_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that gold has only allowed columns and find PII leaked through its free-text values.

    The data directory has no gold table. The gold schema is independent of the data, so an empty lake is checked.
    """
    lake = create_scratch_lake(spark)
    with lake.bronze.commit() as commit:
        commit.create(BRONZE_TABLE, SCHEMAS["users_cdc"])
    refresh(lake, REFERENCE_DATE)
    return audit_gold(lake.gold, read_bronze(spark, data_dir))


def gold_small_group_suppression(
    spark: SparkSession, data_dir: str, min_size: int = 5
) -> DataFrame:
    """Generalise active users, suppressing attribute combinations shared by fewer than `min_size` users."""
    return release_active_users(
        create_lake_from_data_dir(spark, data_dir), REFERENCE_DATE, min_size
    )


def user_history_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all events for a reproducible sample of users (10% by default), excluding PII fields."""
    events = user_events(
        read_bronze(spark, data_dir),
        "uuid",
        "source_ts",
        "email_domain",
        "country",
        "is_deleted",
    )
    return sample_users(events, fraction, seed)
