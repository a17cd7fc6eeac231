"""Extract field paths and types from JSON objects with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.functions.json_text import parse_json, skeleton
from annalake.operators.columns import with_columns_once

_MEMBERS_SCHEMA = "array<struct<path: string, text: string, open: boolean>>"


def as_skeletons(df: DataFrame, json_column: str) -> DataFrame:
    """Replace a string column with its `skeleton`, dropping rows where it is not exactly one JSON object."""
    skeletons = with_columns_once(df, skeleton=skeleton(F.col(json_column)))
    return skeletons.where(F.isnotnull("skeleton")).drop(json_column)


def with_fields(skeletons: DataFrame) -> DataFrame:
    """Add `fields`, the distinct (`field_path`, `json_type`) pairs in each skeleton. Best called after grouping.

    Paths are dot-separated and recurse into objects at any depth, but not into arrays. The type is one of
    'string', 'integer', 'double', 'boolean', 'null', 'array' or 'object'.
    """
    root = F.col("skeleton")
    # The number of opening braces is an upper bound on the nesting depth.
    max_depth = F.octet_length(root) - F.octet_length(F.replace(root, F.lit("{")))
    members = F.aggregate(
        F.array_repeat(F.lit(0), max_depth - 1),
        _parse_members(root, F.lit("")),
        _expand_nested_objects,
    )
    fields = F.transform(
        members,
        lambda member: F.struct(
            member.path.alias("field_path"),
            _infer_json_type(member.text).alias("json_type"),
        ),
    )
    return with_columns_once(skeletons, fields=F.array_distinct(fields))


def _parse_members(json_object: Column, prefix: Column) -> Column:
    """Parse an object's direct members, flagging nested objects as `open` (not yet expanded)."""

    def to_member(entry: Column) -> Column:
        return F.struct(
            F.concat(prefix, entry.key),
            entry.value,
            entry.value.startswith("{").eqNullSafe(True),
        )

    return F.transform(
        F.map_entries(parse_json(json_object, "map<string, string>")), to_member
    ).cast(_MEMBERS_SCHEMA)


def _expand_nested_objects(members: Column, _: Column) -> Column:
    """Expand one nesting level: add the members of each `open` object and clear its flag."""

    def expand(member: Column) -> Column:
        children = _parse_members(member.text, F.concat(member.path, F.lit(".")))
        parent = member.withField("open", F.lit(False))
        return F.when(member.open, F.concat(F.array(parent), children)).otherwise(
            F.array(member)
        )

    has_unexpanded = F.exists(members, lambda member: member.open)
    return F.when(has_unexpanded, F.flatten(F.transform(members, expand))).otherwise(
        members
    )


def _infer_json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text == "1", "integer")
        .otherwise("double")
    )
