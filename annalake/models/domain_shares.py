"""Project e-mail domain shares with a Markov chain."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.analytics.time_travel import is_at_or_before, last_where
from annalake.operators.history import is_live
from annalake.operators.joins import find_hot_keys, salted_lookup
from annalake.sources.events import user_events
from annalake.sources.tables import read_bronze
from annalake.storage.scratch import stage


def compute_domain_transitions(
    bronze: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count `users` active at `end` by their domain at `start` (`origin`, null if none) and `end` (`destination`)."""
    events = user_events(
        bronze.where(is_at_or_before(end)),
        "position",
        "source_ts",
        "is_deleted",
        "email_domain",
    )
    domain = F.when(is_live(), F.col("email_domain"))
    users = events.groupBy("_id").agg(
        last_where(is_at_or_before(start), domain).alias("origin"),
        F.max_by(domain, "position").alias("destination"),
    )
    return (
        users.where(F.isnotnull("destination"))
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("users"))
    )


def project_shares(transitions: DataFrame, months: int) -> DataFrame:
    """Return each domain's current share (month 0) and its share after each application of the transitions.

    Domain cardinality is unbounded, so the transition matrix stays a DataFrame and each month is a join.
    """
    transitions = stage(transitions)
    # Give every domain a self-loop, which carries its share history through each join.
    self_loops = transitions.select(
        F.col("destination").alias("origin"), "destination", F.lit(0).alias("users")
    )
    counts = transitions.where(F.isnotnull("origin")).unionByName(self_loops)
    hot_keys = find_hot_keys(counts, ["origin"])
    origin_totals = counts.groupBy("origin").agg(F.sum("users").alias("observed"))
    probability = F.when(
        F.col("observed") > 0, F.col("users") / F.col("observed")
    ).otherwise(1.0)
    pair_counts = counts.groupBy("origin", "destination").agg(
        F.sum("users").alias("users")
    )
    matrix = stage(
        salted_lookup(
            pair_counts, origin_totals, ["origin"], "destination", "inner", hot_keys
        ).select("origin", "destination", probability.alias("chance"))
    )

    total_users = transitions.agg(F.sum("users")).scalar()
    domain_counts = transitions.groupBy(F.col("destination").alias("origin")).agg(
        F.sum("users").alias("users")
    )
    shares = domain_counts.select(
        "origin", F.array(F.col("users") / total_users).alias("shares")
    )
    share_history = F.first(
        F.when(F.col("origin") == F.col("destination"), F.col("shares")),
        ignorenulls=True,
    )
    next_share = F.sum(F.element_at("shares", -1) * F.col("chance"))
    for _ in range(months):
        joined = salted_lookup(
            matrix, shares, ["origin"], "destination", "inner", hot_keys
        )
        shares = (
            joined.groupBy("destination")
            .agg(F.concat(share_history, F.array(next_share)))
            .toDF("origin", "shares")
        )
    by_month = shares.select("origin", F.posexplode("shares").alias("month", "share"))
    return by_month.select("month", F.col("origin").alias("email_domain"), "share")


def domain_share_projection(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 1, 1),
    end: datetime = datetime(2026, 2, 1),
    months: int = 12,
) -> DataFrame:
    """Project e-mail domain shares `months` ahead by repeating the transitions observed from `start` to `end`."""
    return project_shares(
        compute_domain_transitions(read_bronze(spark, data_dir), start, end), months
    )
