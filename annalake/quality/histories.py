"""Checks of the assumptions behind the user history: valid lifecycles, valid intervals and complete capture."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.ordering import differs
from annalake.operators.history import is_live
from annalake.operators.joins import salted_lookup
from annalake.operators.picks import last_per_key
from annalake.operators.windows import following, preceding, row_number, with_windows
from annalake.sources.events import (
    KeyOrder,
    deduplicate_user_events,
    text_position,
    user_events,
)
from annalake.sources.tables import read_bronze, read_table
from annalake.storage.scratch import stage

_RECONCILED_FIELDS = ("country", "email", "firstname", "lastname", "phone")


def summarise_deletion_signals(bronze: DataFrame) -> DataFrame:
    """Count events, users and latest events per `change_type` and `is_deleted`, and report whether the two agree."""
    signals = ("change_type", "is_deleted")
    per_user = (
        deduplicate_user_events(bronze, "position", *signals)
        .groupBy("_id", *signals)
        .agg(F.count("*").alias("events"), F.max("position").alias("position"))
    )
    # Window partitions stay small: each user has one row per combination, regardless of event count.
    is_last = F.col("position") == F.max("position").over(Window.partitionBy("_id"))
    signals_agree = (F.col("change_type") == "DELETE") == F.col("is_deleted")
    verdict = (
        F.when(signals_agree, "agree")
        .when(~signals_agree, "conflict")
        .otherwise("unknown")
    )
    return (
        per_user.withColumn("is_last", is_last)
        .groupBy(*signals, verdict.alias("verdict"))
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("users"),
            F.count_if("is_last").alias("last_events"),
        )
    )


def find_invalid_transitions(bronze: DataFrame) -> DataFrame:
    """Find events that make an invalid state transition, such as an update after a delete."""
    change_type = F.col("change_type")
    events = deduplicate_user_events(
        bronze, "uuid", "position", "source_ts", "change_type"
    )
    transitions = with_windows(
        events.where(change_type.isin("INSERT", "UPDATE", "DELETE")),
        ["_id"],
        ["position"],
        previous=preceding(F.struct("uuid", "change_type")),
    )
    after_delete = F.col("previous.change_type") == "DELETE"
    violation = (
        F.when(after_delete & (change_type == "UPDATE"), "update_after_delete")
        .when(after_delete & (change_type == "DELETE"), "delete_after_delete")
        .when(~after_delete & (change_type == "INSERT"), "insert_while_live")
    )
    return transitions.where(violation.isNotNull()).select(
        "uuid",
        "_id",
        "source_ts",
        F.col("previous.uuid").alias("previous_uuid"),
        violation.alias("violation"),
    )


def find_invalid_intervals(bronze: DataFrame) -> DataFrame:
    """Find users with null start times or with inverted, overlapping or multiple open validity intervals.

    Each version starts where the previous one ends, and the last is open-ended. Intervals therefore overlap
    if and only if an inverted interval comes after a positive-length one, or a null timestamp leaves more
    than one open-ended interval with a non-null start. This avoids a self-join.
    """
    versions = with_windows(
        user_events(bronze, "position", "source_ts"),
        ["_id"],
        ["position"],
        version_no=row_number(),
        successor=following(F.struct("source_ts")),
    )
    start = F.col("source_ts")
    end = F.col("successor.source_ts")

    def version_no_if(condition: Column) -> Column:
        return F.when(condition, F.col("version_no"))

    has_ts_regression = (
        F.min(version_no_if(start < end)) < F.max(version_no_if(end < start))
    ).eqNullSafe(True)
    user_stats = versions.groupBy("_id").agg(
        F.count("*").alias("versions"),
        F.count_if(start.isNull()).alias("undated"),
        F.count_if(end < start).alias("inverted"),
        F.count_if(end == start).alias("zero_length"),
        F.count_if(end.isNull()).alias("open_versions"),
        (has_ts_regression | (F.count_if(start.isNotNull() & end.isNull()) > 1)).alias(
            "has_overlap"
        ),
    )
    return user_stats.where(
        "undated > 0 OR inverted > 0 OR open_versions > 1 OR has_overlap"
    )


def reconcile_with_export(bronze: DataFrame, export: DataFrame) -> DataFrame:
    """Find users whose CDC state differs from a full export, as of each user's export timestamp."""
    export = export.withColumn("country", F.col("address.country"))
    start = export.agg(F.min("exported_at")).scalar()
    end = export.agg(F.max("exported_at")).scalar()
    bronze_as_of_export = bronze.where(F.col("source_ts") <= end)
    events = user_events(
        bronze_as_of_export, "position", "source_ts", "is_deleted", *_RECONCILED_FIELDS
    )
    # Events before the export started always pass the as-of filter, so only the latest per user is needed.
    candidates = stage(
        last_per_key(
            events.withColumn("source_ts", F.greatest("source_ts", start)),
            ["_id", "source_ts"],
            "position",
        )
    )
    joined = salted_lookup(
        candidates, export.select("_id", "exported_at"), ["_id"], "source_ts"
    )
    states = last_per_key(
        joined.where(F.col("source_ts") <= F.coalesce("exported_at", start)),
        ["_id"],
        "position",
    )

    users = states.select(
        "_id", F.struct("is_deleted", *_RECONCILED_FIELDS).alias("captured")
    ).join(
        export.select("_id", F.struct(*_RECONCILED_FIELDS).alias("exported")),
        "_id",
        "full",
    )
    captured = F.col("captured")
    exported = F.col("exported")
    is_active = is_live(captured["is_deleted"])
    diffs = F.concat_ws(
        ",",
        *(
            F.when(differs(captured[name], exported[name]), name)
            for name in _RECONCILED_FIELDS
        ),
    )
    finding = (
        F.when(captured.isNull(), "not_captured")
        .when(exported.isNull(), F.when(is_active, "missing_in_export"))
        .when(~is_active, "not_live_in_capture")
        .when(diffs != "", "differs")
    )
    findings = users.withColumn("finding", finding).where(F.isnotnull("finding"))
    return findings.select(
        "_id",
        "finding",
        F.when(F.col("finding") == "differs", diffs).alias("differing_fields"),
    )


def find_sort_order_mismatches(bronze: DataFrame) -> DataFrame:
    """Find users whose latest event differs between text and numeric key order, and flag any impact on reports."""
    columns = (
        "position",
        "text_position",
        "uuid",
        "is_deleted",
        "email_domain",
        "country",
    )
    events = user_events(
        bronze.withColumn("text_position", text_position()),
        *columns,
        key_order=KeyOrder.NUMERIC,
    )
    report_fields = F.struct("is_deleted", "email_domain", "country")
    state = F.struct("uuid", is_live().alias("live"), report_fields.alias("reported"))
    latest_states = events.groupBy("_id").agg(
        F.max_by(state, "text_position").alias("text"),
        F.max_by(state, "position").alias("numeric"),
    )
    return latest_states.where(F.col("text.uuid") != F.col("numeric.uuid")).select(
        "_id",
        *(
            F.col(order)[name].alias(f"{order}_{name}")
            for name in ("uuid", "live")
            for order in ("text", "numeric")
        ),
        differs(F.col("text.reported"), F.col("numeric.reported")).alias(
            "affects_reports"
        ),
    )


def delete_signal_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two deletion signals agree and count users whose latest event has a conflict."""
    return summarise_deletion_signals(read_bronze(spark, data_dir))


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid event sequences, such as an update after a delete."""
    return find_invalid_transitions(read_bronze(spark, data_dir))


def history_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with null start times or with inverted, overlapping or multiple open validity intervals."""
    return find_invalid_intervals(read_bronze(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CDC history with a full source export to find lost changes and missing users."""
    return reconcile_with_export(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "users_export")
    )


def sort_order_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users whose current state would change if silver were switched from text to numeric key order."""
    return find_sort_order_mismatches(read_bronze(spark, data_dir))
