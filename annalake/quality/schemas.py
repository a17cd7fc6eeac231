"""Schema inference, schema drift detection and field profiling for the schemaless source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.json_text import number_tag, tag_numbers, untag_scalar
from annalake.operators.columns import with_columns_once
from annalake.operators.history import is_live
from annalake.operators.joins import salted_lookup
from annalake.operators.json_fields import as_skeletons, with_fields
from annalake.sources.archive import read_archived_event_lines
from annalake.sources.events import (
    USER_FIELDS,
    all_user_events,
    extract_event_columns,
    is_user_event,
    with_update_description,
)
from annalake.sources.tables import read_bronze
from annalake.storage.scratch import stage

_SILVER_PATHS = ("address", *USER_FIELDS.values())


def infer_union_schema(lines: DataFrame) -> DataFrame:
    """Return the merged type, presence count and null count of each field path in the lines that are JSON objects."""
    skeletons = with_fields(
        as_skeletons(lines, "line_text")
        .groupBy("skeleton")
        .agg(F.count("*").alias("lines"))
    )
    # A dotted key can produce the same path twice in one line, so presence is counted separately from the types.
    presence = F.array_distinct(
        F.transform(
            "fields", lambda field: field.withField("json_type", F.lit("present"))
        )
    )
    fields = skeletons.select("lines", F.inline(F.concat("fields", presence)))

    def count_lines_with_type(json_type: str) -> Column:
        return F.sum(
            F.when(F.col("json_type") == json_type, F.col("lines")).otherwise(0)
        )

    path_stats = fields.groupBy("field_path").agg(
        F.array_sort(
            F.array_except(F.collect_set("json_type"), F.lit(["present", "null"]))
        ).alias("types"),
        count_lines_with_type("present").alias("lines_present"),
        count_lines_with_type("null").alias("lines_null"),
    )
    field_type = (
        F.when(F.size("types") == 0, "null")
        .when(F.size("types") == 1, F.col("types")[0])
        .when(F.col("types") == F.lit(["double", "integer"]), "double")
        .otherwise("mixed")
    )
    return path_stats.select(
        "field_path", field_type.alias("field_type"), "lines_present", "lines_null"
    )


def detect_schema_drift(bronze: DataFrame) -> DataFrame:
    """Return each user document path and type with its event count, read time range and whether silver keeps it."""
    read_ts_aggs = [
        F.min("first_read_ts").alias("first_read_ts"),
        F.max("last_read_ts").alias("last_read_ts"),
    ]
    documents = as_skeletons(bronze.where(is_user_event()), "payload").withColumns(
        {"first_read_ts": F.col("read_ts"), "last_read_ts": F.col("read_ts")}
    )
    events = stage(documents.groupBy("uuid", "skeleton").agg(*read_ts_aggs))
    # Pre-aggregate events by skeleton. Only uuids with several skeletons need a distinct count per field.
    ambiguous_uuids = (
        events.groupBy("uuid").agg(F.count("*").alias("shapes")).where("shapes > 1")
    )
    skeletons = (
        salted_lookup(events, ambiguous_uuids, ["uuid"], "skeleton")
        .groupBy(
            "skeleton",
            F.when(F.isnotnull("shapes"), F.col("uuid")).alias("ambiguous_uuid"),
        )
        .agg(F.count_if(F.isnull("shapes")).alias("plain_events"), *read_ts_aggs)
    )

    def merge_number_types(field: Column) -> Column:
        is_number = field.json_type.isin("integer", "double")
        return F.when(
            is_number, field.withField("json_type", F.lit("number"))
        ).otherwise(field)

    return (
        with_fields(skeletons)
        .select(
            "*", F.inline(F.array_distinct(F.transform("fields", merge_number_types)))
        )
        .groupBy("field_path", "json_type")
        .agg(
            (F.sum("plain_events") + F.count_distinct("ambiguous_uuid")).alias(
                "events"
            ),
            *read_ts_aggs
        )
        .withColumn("in_silver", F.col("field_path").isin(*_SILVER_PATHS))
    )


def summarise_update_descriptions(bronze: DataFrame) -> DataFrame:
    """Return the event count, user count and latest source timestamp for each path that updates set or remove."""
    events = with_update_description(
        all_user_events(
            bronze.where(F.isnotnull("update_description")),
            "uuid",
            "source_ts",
            "update_description",
        )
    )
    actions = F.create_map(
        F.lit("set"),
        F.map_keys("updated_fields"),
        F.lit("removed"),
        F.col("removed_fields"),
    )
    paths_by_action = events.select("*", F.explode(actions).alias("action", "paths"))
    changes = paths_by_action.withColumn("field_path", F.explode("paths"))
    return changes.groupBy("field_path", "action").agg(
        F.count_distinct("uuid").alias("events"),
        F.count_distinct("_id").alias("users"),
        F.max("source_ts").alias("last_source_ts"),
    )


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Profile each field's raw text in non-deleted documents: nulls, lengths, distinct count and top value."""
    names, tag = list(USER_FIELDS), F.col("tag")
    events_with_tag = with_columns_once(
        bronze.where(is_user_event()), tag=number_tag(F.col("payload"))
    )
    tagged_payloads = with_columns_once(
        events_with_tag, shielded=tag_numbers(F.col("payload"), tag)
    )
    documents = tagged_payloads.withColumn("payload", F.col("shielded"))
    events = extract_event_columns(
        documents, "is_deleted", "tag", *names, as_text=names
    )
    values = events.where(is_live()).select(
        *(untag_scalar(F.col(name), tag).alias(name) for name in names)
    )
    counts = (
        values.unpivot([], names, "field", "value")
        .groupBy("field", "value")
        .agg(F.count("*").alias("rows"))
    )
    all_fields = bronze.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(names)).alias("field")
    )
    has_value = F.isnotnull("value")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return (
        counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            count_rows_where(~has_value).alias("null_rows"),
            count_rows_where(has_value).alias("filled_rows"),
            count_rows_where(F.col("value") == "").alias("empty_rows"),
            F.count("value").alias("distinct_values"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            F.min_by(
                "value", F.when(has_value, F.struct(-F.col("rows"), "value"))
            ).alias("top_value"),
            F.max(F.when(has_value, F.col("rows")).otherwise(0)).alias("top_rows"),
        )
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the union schema of all landed events, showing optional fields and conflicting types."""
    return infer_union_schema(read_archived_event_lines(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the fields and types seen in user documents, when they appeared, and which ones silver drops."""
    return detect_schema_drift(read_bronze(spark, data_dir))


def update_description_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which document fields are set or removed by updates."""
    return summarise_update_descriptions(read_bronze(spark, data_dir))


def user_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text fields that silver reads, to help agree data quality rules with the source's owners."""
    return profile_fields(read_bronze(spark, data_dir))
