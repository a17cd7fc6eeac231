"""Strict JSON parsing, and minification that preserves the original literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from annalake.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SURROGATE_PAIR = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
# Group 1 captures everything from the end of the previous match up to the next number outside a string.
_UP_TO_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)'

# Plain numbers round-trip through Spark unchanged. Others are reformatted: negative zero, and decimals that
# are very small or large, exceed double precision, use an exponent or are zero-padded.
_PLAIN_NUMBER = r"(?:0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}+\.(?:\d{0,7}[1-9]|0))"
_VALUE_END = r"\s*+[,}\]]"
_LOSSY_NUMBER = (
    rf"[:,\[]\s*+(?=[-\d][-+.\deE]*+{_VALUE_END})(?!{_PLAIN_NUMBER}{_VALUE_END})"
)


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON with `from_json`, disallowing single quotes and non-numeric numbers such as NaN."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_well_formed(text: Column, data_type: DataType) -> Column:
    """Parse JSON, setting fields with a type mismatch to null and returning null for malformed input.

    Spark returns a partial result for both kinds of error. Errors are rare, so only the affected rows
    are parsed again to distinguish them. Wrapping the input in an object detects trailing content.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"ended":true}'))
    schema = (
        StructType()
        .add("value", data_type)
        .add("ended", "boolean")
        .add("fault", "string")
    )
    parse_result = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    )

    def extract_if_well_formed(parsed: Column) -> Column:
        is_valid = parsed["ended"] & parsed["fault"].isNull()
        return F.when(is_valid | _parse_single_value(text).isNotNull(), parsed["value"])

    return let(parse_result, extract_if_well_formed)


def sole_object(text: Column) -> Column:
    """Return the minified JSON if `text` is exactly one JSON object, otherwise null."""
    return F.when(text.rlike(r"\A\s*\{"), _parse_single_value(text))


def number_tag(text: Column) -> Column:
    """Return the tag used to preserve numeric literals in `text`, or null if parsing would not reformat any.

    The tag is derived from the MD5 hash of `text` to avoid collisions with its content.
    """
    return F.when(
        text.rlike(_LOSSY_NUMBER), F.concat(F.lit("#"), F.md5(text), F.lit("#"))
    )


def tag_numbers(text: Column, tag: Column) -> Column:
    """Convert all numbers to tag-delimited strings unless `tag` is null. Reversed by `restore_literals`."""
    replacement = F.concat(F.lit('$1"'), tag, F.lit("$2"), tag, F.lit('"'))
    return F.coalesce(
        F.regexp_replace(text, rf"{_UP_TO_NUMBER}({_NUMBER})(?!\s*:)", replacement),
        text,
    )


def untag_scalar(value: Column, tag: Column) -> Column:
    """Strip number tags from a single value extracted from tagged JSON."""
    return F.coalesce(F.replace(_unquote_numbers(value, tag), tag), value)


def restore_literals(serialised: Column, tag: Column) -> Column:
    """Restore tagged numbers and escaped surrogate pairs (such as emoji) in JSON serialised by Spark."""

    def unescape(token: Column) -> Column:
        character = F.decode(F.unhex(F.replace(token, F.lit("\\u"))), "UTF-16BE")
        return F.when(token.rlike(_SURROGATE_PAIR), character).otherwise(token)

    untagged = F.coalesce(_unquote_numbers(serialised, tag), serialised)
    tokens = F.regexp_extract_all(untagged, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]+"), 0)
    return F.when(
        serialised.contains("\\uD"), F.array_join(F.transform(tokens, unescape), "")
    ).otherwise(untagged)


def quoted_member(minified_json: Column, field_name: str) -> Column:
    """Return a top-level field's value, including its quotes, if it is a JSON string, otherwise null."""
    value = parse_json(minified_json, f"`{field_name}` variant")[field_name]
    return F.when(
        minified_json.contains(f'"{field_name}":"'),
        F.when(is_json_string(value), F.to_json(value)),
    )


def is_json_string(value: Column) -> Column:
    """Return whether a variant holds a string."""
    return F.schema_of_variant(value) == "STRING"


def skeleton(text: Column) -> Column:
    """Replace string values with "" and numbers with 1 or 1.1; null unless `text` is exactly one JSON object.

    Documents with the same fields and types usually give the same result, so it can serve as a grouping key.
    """
    masked = F.regexp_replace(
        text, rf'\G([^"]*+)"(?:({_STRING_BODY})(?="\s*:)|{_STRING_BODY})"', '$1"$2"'
    )
    return F.regexp_replace(
        let(masked, sole_object), rf"{_UP_TO_NUMBER}-?\d++", r"$1\1"
    )


def _unquote_numbers(serialised: Column, tag: Column) -> Column:
    return F.replace(
        F.replace(serialised, F.concat(F.lit('"'), tag)), F.concat(tag, F.lit('"'))
    )


def _parse_single_value(text: Column) -> Column:
    """Return the parsed value if `text` is exactly one JSON value, otherwise null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed as
    the first element of an array, followed by its hash as a sentinel. The sentinel is the second
    element only if the value is complete and has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    return let(
        elements, lambda parsed: F.when(F.get(parsed, 1) == sentinel, F.get(parsed, 0))
    )
