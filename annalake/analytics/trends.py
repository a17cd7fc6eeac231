"""Daily and weekly user trends, and a breakdown of the current user base.

Totals are computed as running sums of deltas instead of building a snapshot per period, so each user
contributes rows only for periods in which their state changed. Events are first aggregated to one row
per user and period, so window sizes depend on the number of periods rather than on event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.times import week_start
from annalake.operators.history import is_live
from annalake.plans.gold import build_standalone_gold
from annalake.sources.events import user_events
from annalake.sources.tables import read_bronze
from annalake.storage.lake import create_lake_from_data_dir
from annalake.storage.scratch import stage


def get_period_end_states(
    bronze_df: DataFrame,
    period: Column,
    state_cols: Sequence[str] = (),
    **agg_exprs: Column
) -> DataFrame:
    """Return the ending `state`, previous state (`before`) and live flags for each user and period with events."""
    events_df = user_events(
        bronze_df.where(F.isnotnull("source_ts")),
        "position",
        "source_ts",
        "is_deleted",
        *state_cols,
    )
    user_periods_df = events_df.groupBy("_id", period.alias("period")).agg(
        F.max(F.struct("position", "is_deleted", *state_cols)).alias("latest"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    preceding_window = (
        Window.partitionBy("_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        user_periods_df.withColumn("before", F.max("latest").over(preceding_window))
        .withColumn("state", F.greatest("before", "latest"))
        .withColumns(
            {
                "is_live": is_live(F.col("state.is_deleted")),
                "was_live": is_live(F.col("before.is_deleted")),
            }
        )
    )


def domain_deltas() -> Column:
    """Generate two (`email_domain`, `change`) rows: +1 for `state` and -1 for `before`, or 0 where not live."""

    def build_delta(state: Column, sign: int) -> Column:
        delta = F.when(is_live(state["is_deleted"]), sign).otherwise(0)
        return F.struct(
            state["email_domain"].alias("email_domain"), delta.alias("change")
        )

    return F.inline(
        F.array(build_delta(F.col("state"), 1), build_delta(F.col("before"), -1))
    )


def compute_daily_balance(bronze_df: DataFrame) -> DataFrame:
    """Compute end-of-day active users and day-over-day gains and losses for every calendar day."""
    deltas_df = (
        get_period_end_states(bronze_df, F.to_date("source_ts"))
        .groupBy("period")
        .agg(
            F.count_if(F.col("is_live") & ~F.col("was_live")).alias("gained"),
            F.count_if(F.col("was_live") & ~F.col("is_live")).alias("lost"),
        )
    )
    day_window = Window.orderBy("period")
    intervals_df = deltas_df.withColumns(
        {
            "active_users": F.sum(F.col("gained") - F.col("lost")).over(day_window),
            "last_day": F.coalesce(F.lead("period").over(day_window) - 1, "period"),
        }
    )
    daily_df = intervals_df.withColumn(
        "day", F.explode(F.sequence("period", "last_day"))
    )
    has_events = F.col("day") == F.col("period")
    delta_cols = [
        F.when(has_events, F.col(name)).otherwise(0).alias(name)
        for name in ("gained", "lost")
    ]
    return daily_df.select("day", "active_users", *delta_cols)


def compute_weekly_domain_shares(bronze_df: DataFrame) -> DataFrame:
    """Compute each email domain's count and share of active users at the end of every week with events."""
    deltas_df = (
        get_period_end_states(bronze_df, week_start("source_ts"), ["email_domain"])
        .select(F.col("period").alias("week_start"), domain_deltas())
        .groupBy("week_start", "email_domain")
        .agg(F.sum("change").alias("change"))
        .transform(stage)
    )
    week_window = Window.orderBy("week_start")
    weeks_df = F.broadcast(
        deltas_df.groupBy("week_start").agg(
            F.row_number().over(week_window).alias("week_no"),
            F.count("*")
            .over(
                week_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("weeks"),
            F.sum(F.sum("change")).over(week_window).alias("live_users"),
        )
    )
    domain_window = Window.partitionBy("email_domain").orderBy("week_no")
    intervals_df = deltas_df.join(weeks_df, "week_start").select(
        "email_domain",
        F.sum("change").over(domain_window).alias("number_of_users"),
        F.sequence(
            "week_no", F.coalesce(F.lead("week_no").over(domain_window) - 1, "weeks")
        ).alias("week_numbers"),
    )
    return (
        intervals_df.where(F.col("number_of_users") > 0)
        .withColumn("week_no", F.explode("week_numbers"))
        .join(weeks_df, "week_no")
        .select(
            "week_start",
            "email_domain",
            "number_of_users",
            (F.col("number_of_users") / F.col("live_users")).alias("share"),
        )
    )


def compute_cohort_retention(bronze_df: DataFrame) -> DataFrame:
    """Compute end-of-week retention for each weekly sign-up cohort, for every week since sign-up."""
    signed_up = F.bool_or(F.col("change_type") == "INSERT")
    user_weeks_df = get_period_end_states(
        bronze_df, week_start("source_ts"), ["change_type"], signed_up=signed_up
    )
    cohort_week = F.min(F.when(F.col("signed_up"), F.col("period"))).over(
        Window.partitionBy("_id")
    )
    deltas_df = (
        user_weeks_df.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", F.greatest("period", "cohort_week").alias("week"))
        .agg(
            F.count_if(F.col("period") == F.col("cohort_week")).alias("joined"),
            F.sum(F.col("is_live").cast("int") - F.col("was_live").cast("int")).alias(
                "change"
            ),
        )
        .withColumn("final_week", F.max("week").over(Window.partitionBy()))
        .where(F.isnotnull("cohort_week"))
    )

    def weeks_since_signup(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    interval_end = F.coalesce(F.lead("week").over(cohort_window) - 7, "final_week")
    intervals_df = deltas_df.select(
        "cohort_week",
        F.sequence(
            weeks_since_signup(F.col("week")), weeks_since_signup(interval_end)
        ).alias("weeks_since"),
        F.sum("joined").over(cohort_window).alias("cohort_users"),
        F.sum("change").over(cohort_window).alias("retained_users"),
    )
    return intervals_df.withColumns(
        {
            "weeks_since": F.explode("weeks_since"),
            "retention": F.col("retained_users") / F.col("cohort_users"),
        }
    )


def build_user_cube(gold_df: DataFrame) -> DataFrame:
    """Count current versions and distinct users over a cube of country, age group and email domain.

    `rolled_up` is the grouping ID, a bitmask that distinguishes subtotals from null values: 4 means
    country is rolled up, 2 age group and 1 email domain.
    """
    dimensions = ("country", "age_group", "email_domain")
    cube_df = (
        gold_df.where("is_current")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("current_rows"),
            F.count_distinct("_id").alias("users"),
        )
    )
    return cube_df.select("rolled_up", *dimensions, "current_rows", "users")


def daily_user_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of active users per day, with gains and losses."""
    return compute_daily_balance(read_bronze(spark, data_dir))


def domain_distribution_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each email domain's share of active users by week."""
    return compute_weekly_domain_shares(read_bronze(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each weekly sign-up cohort that still has an account in later weeks."""
    return compute_cohort_retention(read_bronze(spark, data_dir))


def active_user_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users for every combination of country, age group and domain, with all subtotals."""
    return build_user_cube(
        build_standalone_gold(create_lake_from_data_dir(spark, data_dir))
    )
