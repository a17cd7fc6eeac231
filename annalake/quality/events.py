"""Event-level data quality checks: validation rules, capture lag and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.times import seconds_between
from annalake.operators.picks import first_per_key
from annalake.operators.windows import key_count, row_number, with_windows
from annalake.sources.events import CONVERSIONS, all_user_events
from annalake.sources.tables import BRONZE_COLUMNS, read_bronze
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir
from annalake.storage.layer import Figures

VALIDATED_TABLE = "validated_user_events"
INVALID_TABLE = "quarantined_user_events"

_INTEGER_PATTERN = r"\s*-?(0|[1-9]\d*)\s*"
_INTEGER_PAIR_PATTERN = rf"\A\s*\[{_INTEGER_PATTERN},{_INTEGER_PATTERN}\]\s*\z"
_EMAIL_PATTERN = r"\A[^@ ]++@[^@ ]++\z"
_LAG_PERCENTILES = {"median_lag": 50, "p95_lag": 95, "p99_lag": 99}


def validate_events(lake: Lake) -> Figures:
    """Split distinct user events into a validated table and a quarantine table that lists the violated rules."""
    rules = _rule_violation_conditions()
    with lake.silver.commit() as commit:
        deduplicated = lake.bronze.read(BRONZE_TABLE).distinct()
        events = all_user_events(
            deduplicated,
            *BRONZE_COLUMNS,
            *CONVERSIONS,
            "email",
            flag_unconvertible=True,
        )
        violations = F.array_compact(
            F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
        )
        commit.drop(VALIDATED_TABLE)
        commit.drop(INVALID_TABLE)
        _, metrics = commit.route(
            events.select(*BRONZE_COLUMNS, "_id", violations.alias("rules")),
            F.when(F.size("rules") > 0, INVALID_TABLE).otherwise(VALIDATED_TABLE),
            {
                VALIDATED_TABLE: BRONZE_COLUMNS,
                INVALID_TABLE: (*BRONZE_COLUMNS, "_id", "rules"),
            },
            measures={
                rule: F.count_if(F.array_contains("rules", rule)) for rule in rules
            },
        )
        commit.record(VALIDATED_TABLE, rows_inserted=metrics[VALIDATED_TABLE])
        return commit.record(
            INVALID_TABLE,
            rows_inserted=metrics[INVALID_TABLE],
            **{rule: metrics[rule] for rule in rules},
        )


def compute_capture_lag(bronze: DataFrame) -> DataFrame:
    """Compute exact lag percentiles (seconds from `source_ts` to first `read_ts`) per stream and read date."""
    first_reads = first_per_key(
        bronze.select("uuid", "read_ts", "source_ts", "stream_name"),
        ["uuid"],
        "read_ts",
    )
    lags = first_reads.where(F.isnotnull("source_ts")).select(
        "stream_name",
        F.to_date("read_ts").alias("read_date"),
        seconds_between(F.col("source_ts"), F.col("read_ts")).alias("lag"),
    )
    # Use ranks because Spark's exact percentile would buffer a whole day's lags in one task's memory.
    group_keys = ["stream_name", "read_date"]
    ranked = with_windows(
        lags, group_keys, ["lag"], rank=row_number(), size=key_count()
    )
    percentiles = [
        F.min(
            F.when(F.col("rank") * 100 >= F.col("size") * percent, F.col("lag"))
        ).alias(name)
        for name, percent in _LAG_PERCENTILES.items()
    ]
    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("events"),
        *percentiles,
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > 3600).alias("over_one_hour"),
    )


def summarise_duplicates(bronze: DataFrame) -> DataFrame:
    """Return event, redelivery and replay counts and the maximum redelivery delay per stream and first read date.

    A redelivery is the same uuid with a different `read_ts`; a replay is a re-ingested row.
    """
    deliveries = bronze.groupBy("uuid", "read_ts", "stream_name").agg(
        F.count("*").alias("rows")
    )
    events = first_per_key(
        deliveries,
        ["uuid"],
        "read_ts",
        deliveries=F.count("*"),
        copies=F.sum("rows"),
        last_read_ts=F.max("read_ts"),
    )
    return events.groupBy("stream_name", F.to_date("read_ts").alias("read_date")).agg(
        F.count("*").alias("events"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.sum(F.col("copies") - F.col("deliveries")).alias("replays"),
        F.max(seconds_between(F.col("read_ts"), F.col("last_read_ts"))).alias(
            "max_redelivery_seconds"
        ),
    )


def _rule_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result counts as passing."""
    return {
        "missing_id": F.coalesce("_id", F.lit("")) == "",
        "missing_source_ts": F.isnull("source_ts"),
        "bad_sort_keys": ~F.coalesce("sort_keys", F.lit("")).rlike(
            _INTEGER_PAIR_PATTERN
        ),
        "bad_deleted_flag": F.isnull("is_deleted"),
        "bad_birthday": F.col("unconvertible_birthday"),
        "bad_latitude": F.col("unconvertible_latitude") | (F.abs("latitude") > 90),
        "bad_longitude": F.col("unconvertible_longitude") | (F.abs("longitude") > 180),
        "bad_email": ~F.col("email").rlike(_EMAIL_PATTERN),
    }


def user_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user events against the rules silver relies on and return one row per violation."""
    lake = create_lake_from_data_dir(spark, data_dir)
    validate_events(lake)
    return lake.silver.read(INVALID_TABLE).select(
        "uuid", "read_ts", F.explode("rules").alias("rule"), "_id"
    )


def capture_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure capture lag per stream and day as a baseline for a freshness SLO."""
    return compute_capture_lag(read_bronze(spark, data_dir))


def repeats_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries and replays per stream and day, and report the required deduplication window."""
    return summarise_duplicates(read_bronze(spark, data_dir))
