"""User report queries. They read only gold and work on both the fully rebuilt and the incremental table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.defaults import PROVIDER
from annalake.functions.conversions import two_decimals
from annalake.functions.times import minute_boundaries_between
from annalake.operators.history import is_live
from annalake.operators.shares import with_share
from annalake.operators.windows import SlicedRows, preceding
from annalake.plans.gold import build_standalone_gold
from annalake.storage.lake import create_lake_from_data_dir

DEFAULT_PROVIDER = "gmail.com"


def active_user_count(gold_df: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct users that have a current version."""
    return gold_df.where("is_current").agg(
        F.count_distinct("_id").alias("active_users")
    )


def domain_distribution(gold_df: DataFrame) -> DataFrame:
    """Return the current record count, overall total and fraction of the total per email domain, including null."""
    counts_df = (
        gold_df.where("is_current")
        .groupBy("email_domain")
        .agg(F.count("*").alias("number_of_users"))
    )
    shares_df = with_share(
        counts_df, "number_of_users", share="percentage", total="total_users"
    )
    return shares_df.orderBy(F.asc_nulls_last("email_domain"))


def provider_share(gold_df: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Return the percentage of current records that use `provider`, or an empty result if none do."""
    counts_df = gold_df.where("is_current").agg(
        F.count_if(F.col("email_domain") == provider).alias("matches"),
        F.count("*").alias("total"),
    )
    percentage = two_decimals(F.col("matches") / F.col("total") * 100)
    return counts_df.where(F.col("matches") > 0).select(
        F.lit(provider).alias("email_domain"),
        percentage.alias("active_users_percentage"),
    )


def top_provider_countries(
    gold_df: DataFrame, provider: str = DEFAULT_PROVIDER, top_n: int = 3
) -> DataFrame:
    """Return the countries with the most current records that use `provider`, in descending order of count."""
    provider_users_df = gold_df.where(
        F.col("is_current") & (F.col("email_domain") == provider)
    )
    counts_df = provider_users_df.groupBy("country").agg(
        F.count("*").alias("number_of_users")
    )
    return counts_df.orderBy(
        F.desc("number_of_users"), F.asc_nulls_last("country")
    ).limit(top_n)


def domain_changer_count(gold_df: DataFrame) -> DataFrame:
    """Return a single row with the number of users whose non-deleted versions have more than one email domain."""
    has_changed = F.min("email_domain") != F.max("email_domain")
    users_df = gold_df.where(is_live()).groupBy("_id").agg(has_changed.alias("changed"))
    return users_df.agg(F.count_if("changed").alias("total_number_of_users"))


def moves(gold_df: DataFrame, attribute: str) -> DataFrame:
    """Count an attribute's transitions from `origin` to `destination`, skipping over deletes and nulls."""
    order_column = (
        "surrogate_key" if "surrogate_key" in gold_df.columns else "version_no"
    )
    non_null_df = gold_df.where(is_live() & F.isnotnull(attribute)).select(
        "_id", order_column, attribute
    )
    sorted_rows = SlicedRows.sorted_by(non_null_df, ["_id", order_column], stored=True)
    lagged_df = sorted_rows.over(
        ["_id"], origin=preceding(F.col(attribute))
    ).rows.withColumnRenamed(attribute, "destination")
    transitions_df = lagged_df.where(F.col("origin") != F.col("destination"))
    return transitions_df.groupBy("origin", "destination").agg(
        F.count("*").alias("moves")
    )


def top_domain_transitions(gold_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent email domain transitions, in descending order of count."""
    transitions_df = moves(gold_df, "email_domain").toDF(
        "from_domain", "to_domain", "transition_count"
    )
    return transitions_df.orderBy(
        F.desc("transition_count"), "from_domain", "to_domain"
    ).limit(top_n)


def event_spans(versions_df: DataFrame, time_column: str = "valid_from") -> DataFrame:
    """Return `span_minutes` from first to last event for each user with multiple events, including deletes."""
    users_df = versions_df.groupBy("_id").agg(
        F.count("*").alias("events"),
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
    )
    multi_event_users_df = users_df.where(
        (F.col("events") > 1) & F.isnotnull("first_at")
    )
    return multi_event_users_df.select(
        minute_boundaries_between("first_at", "last_at").alias("span_minutes")
    )


def average_event_span(gold_df: DataFrame) -> DataFrame:
    """Return a single row with the mean of `event_spans`, which is null if there are no spans."""
    return event_spans(gold_df).agg(
        two_decimals(F.avg("span_minutes")).alias("average_time_span_in_minutes")
    )


def user_report(gold_df: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Union all seven reports into one long-format table with `report`, up to two labels and a `value`."""
    reports = {
        "report_active_users": active_user_count(gold_df),
        "report_provider_share": provider_share(gold_df, provider),
        "report_domain_distribution": domain_distribution(gold_df).select(
            "email_domain", "number_of_users"
        ),
        "report_top_provider_countries": top_provider_countries(gold_df, provider),
        "report_domain_changers": domain_changer_count(gold_df),
        "report_top_domain_transitions": top_domain_transitions(gold_df),
        "report_average_event_span": average_event_span(gold_df),
    }
    return reduce(
        DataFrame.unionByName,
        (_to_report_rows(name, report_df) for name, report_df in reports.items()),
    )


def _to_report_rows(report_name: str, report_df: DataFrame) -> DataFrame:
    *label_columns, value_column = report_df.columns
    first_label, second_label = [*map(F.col, label_columns), F.lit(None), F.lit(None)][
        :2
    ]
    return report_df.select(
        F.lit(report_name).alias("report"),
        first_label.cast("string").alias("label_1"),
        second_label.cast("string").alias("label_2"),
        F.col(value_column).cast("double").alias("value"),
    )


def report_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users who have a current version."""
    return active_user_count(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir))
    )


def report_provider_share(
    spark: SparkSession, data_dir: str, provider: str = PROVIDER
) -> DataFrame:
    """Return the percentage of active users who use the given email provider."""
    return provider_share(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir)), provider
    )


def report_domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of active users for each email domain."""
    return domain_distribution(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir))
    )


def report_top_provider_countries(
    spark: SparkSession, data_dir: str, provider: str = PROVIDER
) -> DataFrame:
    """Return the three countries with the most active users of the given email provider."""
    return top_provider_countries(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir)), provider
    )


def report_domain_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose email domain changed at least once."""
    return domain_changer_count(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir))
    )


def report_top_domain_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent email domain transitions."""
    return top_domain_transitions(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir))
    )


def report_average_event_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of minutes between the first and last event of users with multiple events."""
    return average_event_span(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir))
    )
