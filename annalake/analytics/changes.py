"""Change analysis across consecutive user versions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.defaults import REFERENCE_DATE
from annalake.functions.generalise import age_group
from annalake.functions.ordering import differs
from annalake.functions.times import minute_boundaries_between
from annalake.operators.history import is_live
from annalake.operators.windows import key_min, preceding, with_windows
from annalake.plans.gold import build_standalone_gold
from annalake.plans.reports import moves
from annalake.sources.events import (
    TEXT_FIELDS,
    all_user_events,
    deduplicate_user_events,
)
from annalake.sources.tables import read_bronze
from annalake.storage.lake import create_lake_from_data_dir


def get_field_changes(bronze_df: DataFrame) -> DataFrame:
    """Return one row per field whose string value differs between consecutive live versions of a user."""
    events_df = deduplicate_user_events(
        bronze_df,
        "uuid",
        "position",
        "source_ts",
        "is_deleted",
        *TEXT_FIELDS,
        as_text=TEXT_FIELDS
    )
    versions_df = with_windows(
        events_df.where(is_live()),
        ["_id"],
        ["position"],
        before=preceding(F.struct(*TEXT_FIELDS)),
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in TEXT_FIELDS
    ]
    unpivoted_df = versions_df.where(F.isnotnull("before")).select(
        "uuid", "_id", "source_ts", F.inline(F.array(*comparisons))
    )
    return unpivoted_df.where(differs(F.col("old_value"), F.col("new_value"))).select(
        "uuid",
        "field",
        "_id",
        F.col("source_ts").alias("changed_at"),
        "old_value",
        "new_value",
    )


def enrich_deletions(bronze_df: DataFrame, reference_year: int) -> DataFrame:
    """Enrich each delete event with the account age and the generalised attributes of the last live version."""
    events_df = deduplicate_user_events(
        bronze_df,
        "uuid",
        "position",
        "source_ts",
        "is_deleted",
        "email_domain",
        "birthday",
        "country",
    )
    live_state = F.when(
        is_live(), F.struct("uuid", "email_domain", "birthday", "country")
    )
    versions_df = with_windows(
        events_df,
        ["_id"],
        ["position"],
        last_live=preceding(live_state),
        opened_at=key_min(F.col("source_ts")),
    )
    return versions_df.where("is_deleted").select(
        "uuid",
        "_id",
        F.col("source_ts").alias("deleted_at"),
        F.col("last_live.uuid").alias("last_live_uuid"),
        "last_live.email_domain",
        age_group("last_live.birthday", reference_year).alias("age_group"),
        "last_live.country",
        minute_boundaries_between("opened_at", "source_ts").alias("account_minutes"),
    )


def count_email_changers(bronze_df: DataFrame) -> DataFrame:
    """Return one row counting users who have an email, who changed it, and who changed it within one domain."""

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    events_df = all_user_events(bronze_df, "is_deleted", "email", "email_domain").where(
        is_live() & F.isnotnull("email")
    )
    users_df = events_df.groupBy("_id").agg(
        has_multiple_values("email").alias("new_address"),
        has_multiple_values("email_domain").alias("new_domain"),
    )
    return users_df.agg(
        F.count("*").alias("users_with_email"),
        F.count_if("new_address").alias("address_changers"),
        F.count_if(F.col("new_address") & ~F.col("new_domain")).alias(
            "same_domain_changers"
        ),
    )


def compute_net_migration(gold_df: DataFrame) -> DataFrame:
    """Compute inbound, outbound and net moves per country, with the most common country of origin."""
    routes_df = moves(gold_df.where(F.isnotnull("_id")), "country")
    flows_df = routes_df.withColumn(
        "country", F.explode(F.array("origin", "destination"))
    )
    is_inbound = F.col("country") == F.col("destination")
    moves_in = F.sum(F.when(is_inbound, F.col("moves")).otherwise(0))
    moves_out = F.sum(F.when(is_inbound, 0).otherwise(F.col("moves")))
    return flows_df.groupBy("country").agg(
        moves_in.alias("moves_in"),
        moves_out.alias("moves_out"),
        (moves_in - moves_out).alias("net_moves"),
        F.min_by(
            "origin", F.when(is_inbound, F.struct(-F.col("moves"), "origin"))
        ).alias("top_origin"),
    )


def user_field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit log with old and new values from full-document versions."""
    return get_field_changes(read_bronze(spark, data_dir))


def deletions_with_last_state(
    spark: SparkSession, data_dir: str, reference_date: date = REFERENCE_DATE
) -> DataFrame:
    """Enrich key-only delete events with the user's last email domain, age group and country."""
    return enrich_deletions(read_bronze(spark, data_dir), reference_date.year)


def report_email_address_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who changed their email address, including same-domain changes not visible in gold."""
    return count_email_changers(read_bronze(spark, data_dir))


def country_net_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user moves into and out of each country, with the most common country of origin."""
    return compute_net_migration(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir))
    )
