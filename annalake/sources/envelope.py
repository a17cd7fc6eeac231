"""Parse and validate landed lines to produce bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.functions.json_text import (
    restore_literals,
    number_tag,
    parse_json,
    quoted_member,
    tag_numbers,
    sole_object,
    untag_scalar,
)
from annalake.functions.times import parse_iso_timestamp
from annalake.operators.columns import with_columns_once
from annalake.sources.tables import BRONZE_COLUMNS

# Event envelope fields. All are declared as strings: no schema is inferred from a batch, and
# nested fields stay JSON text, so schema drift in the documents cannot break ingestion.
_TEXT_MEMBERS = ("uuid", "object", "read_method", "stream_name")
_TIME_MEMBERS = {"read_timestamp": "read_ts", "source_timestamp": "source_ts"}
_JSON_MEMBERS = ("sort_keys", "source_metadata", "payload", "update_description")
ENVELOPE_SCHEMA = ", ".join(
    f"{name} string" for name in (*_TEXT_MEMBERS, *_TIME_MEMBERS, *_JSON_MEMBERS)
)


def is_blank() -> Column:
    """Return whether `line_text` is empty or contains only whitespace."""
    return ~F.col("line_text").rlike(r"\S")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding the eleven bronze columns and a rejection `reason` that is null for accepted lines.

    A line is accepted if it is a single JSON object whose two timestamps are each valid, null or absent.
    The JSON columns are compact and preserve the source's key order and numeric literals, with text unescaped.
    """
    text, tag = F.col("line_text"), F.col("_tag")
    objects = with_columns_once(lines, _tag=number_tag(text))
    objects = with_columns_once(objects, _shielded=tag_numbers(text, tag))
    objects = with_columns_once(objects, _object=sole_object(F.col("_shielded")))
    events = with_columns_once(objects, _event=parse_json("_object", ENVELOPE_SCHEMA))

    event_json = F.col("_object")
    event = F.col("_event")
    members = [
        F.coalesce(quoted_member(event_json, name), event[name])
        for name in _JSON_MEMBERS
    ]
    events = with_columns_once(
        events,
        _json=F.transform(
            F.array(*members, event_json),
            lambda json_text: restore_literals(json_text, tag),
        ),
        **{name: untag_scalar(event[name], tag) for name in _TEXT_MEMBERS},
        **{
            column: parse_iso_timestamp(event[name])
            for name, column in _TIME_MEMBERS.items()
        },
    )

    reason = F.when(event_json.isNull(), "not_json_object")
    for name, column in _TIME_MEMBERS.items():
        reason = reason.when(event[name].isNotNull() & F.isnull(column), f"bad_{name}")
    json_columns = {
        name: F.col("_json")[index]
        for index, name in enumerate((*_JSON_MEMBERS, "raw_json"))
    }
    return events.withColumns({**json_columns, "reason": reason}).select(
        *BRONZE_COLUMNS, *lines.columns, "reason"
    )
