"""Extract typed columns from the JSON in bronze rows.

Callers name the columns they need, and only those are parsed. A name is a bronze column, a key of
`USER_FIELDS`, one of `METADATA_FIELDS`, `sort_key_1`, `sort_key_2`, `email_domain`, or `position`:
a value that sorts events in change log order, by their two sort keys, then uuid and read time.
"""

from collections.abc import Collection, Iterable, Mapping
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from annalake.functions.conversions import to_flag, to_integer, to_number, to_real_date
from annalake.functions.generalise import email_domain
from annalake.functions.json_text import is_json_string, parse_well_formed
from annalake.functions.ordering import nulls_last
from annalake.operators.columns import with_columns_once
from annalake.operators.history import is_live
from annalake.operators.picks import first_per_key, last_per_key

# The fields of a user document that silver keeps, and their paths in the payload.
USER_FIELDS = {
    "_id": "_id",
    "firstname": "firstname",
    "lastname": "lastname",
    "email": "email",
    "phone": "phone",
    "birthday": "birthday",
    "gender": "gender",
    "street": "address.street",
    "city": "address.city",
    "zipcode": "address.zipcode",
    "country": "address.country",
    "latitude": "address.latitude",
    "longitude": "address.longitude",
    "website": "website",
    "image": "image",
}
# Attributes stored as strings in the source documents.
TEXT_FIELDS = tuple(
    name for name in USER_FIELDS if name not in ("_id", "latitude", "longitude")
)
METADATA_FIELDS = ("change_type", "is_deleted")

# Type conversions for the non-string columns.
CONVERSIONS = {
    "birthday": to_real_date,
    "latitude": to_number,
    "longitude": to_number,
    "is_deleted": to_flag,
}

_ORDER_COLUMNS = ("sort_key_1", "sort_key_2", "position")
_UPDATE_DESCRIPTION = StructType(
    [
        StructField("updatedFields", MapType(StringType(), StringType())),
        StructField("removedFields", ArrayType(VariantType())),
    ]
)
_PLAIN_SORT_KEYS_PATTERN = r"\A\[[1-9]\d*+,[1-9]\d*+\]\z"


class KeyOrder(StrEnum):
    """Comparison mode for sort keys. As text, '10' precedes '9'; only numeric order gives the true log order."""

    TEXT = "text"
    NUMERIC = "numeric"


def is_user_event() -> Column:
    """Return whether a bronze row belongs to the users collection."""
    return F.col("object") == "users"


def extract_event_columns(
    bronze: DataFrame,
    *names: str,
    as_text: Collection[str] = (),
    key_order: KeyOrder = KeyOrder.TEXT,
    fields: Mapping[str, str] = USER_FIELDS,
    flag_unconvertible: bool = False,
) -> DataFrame:
    """Extract the named columns from every bronze row. Missing, malformed and unconvertible values become null.

    Fields listed in `as_text` are not converted. `flag_unconvertible` adds a boolean column
    `unconvertible_<name>` for each converted field.
    """
    paths = {name: fields[name] for name in names if name in fields}
    metadata_fields = [name for name in names if name in METADATA_FIELDS]
    parse_exprs, columns = {}, {}
    if "email_domain" in names:
        paths["email"] = fields["email"]
        columns["email_domain"] = email_domain(
            _get_nested_field("_document", fields["email"])
        )
    if paths:
        parse_exprs["_document"] = parse_well_formed(
            F.col("payload"), _build_string_schema(paths.values())
        )
        columns |= {
            name: _get_nested_field("_document", path) for name, path in paths.items()
        }
    if metadata_fields:
        parse_exprs["_source"] = parse_well_formed(
            F.col("source_metadata"), _build_string_schema(metadata_fields)
        )
        columns |= {
            name: _get_nested_field("_source", name) for name in metadata_fields
        }
    if any(name in _ORDER_COLUMNS for name in names):
        parse_exprs["_keys"] = _parse_sort_keys(key_order)
        first_key = F.get("_keys", 0)
        second_key = F.get("_keys", 1)
        columns |= {
            "sort_key_1": first_key,
            "sort_key_2": second_key,
            "position": _log_position(first_key, second_key),
        }
    flags = []
    for name, convert in CONVERSIONS.items():
        if name in columns and name not in as_text:
            raw_value, columns[name] = columns[name], convert(columns[name])
            if flag_unconvertible:
                flags.append(
                    (raw_value.isNotNull() & columns[name].isNull()).alias(
                        f"unconvertible_{name}"
                    )
                )
    parsed = with_columns_once(bronze, **parse_exprs) if parse_exprs else bronze
    return parsed.select(
        *(columns[name].alias(name) if name in columns else name for name in names),
        *flags,
    )


def all_user_events(bronze: DataFrame, *names: str, **options) -> DataFrame:
    """Return `_id` and the named columns for all events in the users collection, including those with a null `_id`."""
    return extract_event_columns(
        bronze.where(is_user_event()), "_id", *names, **options
    )


def user_events(bronze: DataFrame, *names: str, **options) -> DataFrame:
    """Return `_id` and the named columns for user events with a non-null `_id`, including duplicates."""
    return all_user_events(bronze, *names, **options).where(F.isnotnull("_id"))


def deduplicate_user_events(bronze: DataFrame, *names: str, **options) -> DataFrame:
    """Like `user_events`, but first deduplicate bronze by uuid, keeping the row with the earliest `read_ts`."""
    required_columns = dict.fromkeys(["uuid", "read_ts", "object", "_id", *names])
    deduped = first_per_key(
        extract_event_columns(bronze, *required_columns, **options),
        ["uuid"],
        nulls_last("read_ts"),
    )
    return deduped.where(is_user_event() & F.isnotnull("_id")).select("_id", *names)


def active_users(bronze: DataFrame, *names: str) -> DataFrame:
    """Return `_id` and the named columns from each user's latest event, excluding deleted users."""
    events = user_events(bronze, "position", "is_deleted", *names)
    return (
        last_per_key(events, ["_id"], "position").where(is_live()).select("_id", *names)
    )


def document_id() -> Column:
    """Extract `_id` from a bronze row's payload."""
    return parse_well_formed(F.col("payload"), _build_string_schema(["_id"]))["_id"]


def text_position() -> Column:
    """Return a bronze row's `position`, with its sort keys compared as text."""
    keys = _parse_sort_keys(KeyOrder.TEXT)
    return _log_position(F.get(keys, 0), F.get(keys, 1))


def with_update_description(events: DataFrame) -> DataFrame:
    """Replace `update_description` with `updated_fields` (a nullable map) and `removed_fields` (an array)."""
    description = parse_well_formed(F.col("update_description"), _UPDATE_DESCRIPTION)
    removed = F.filter("_description.removedFields", is_json_string).cast(
        "array<string>"
    )
    return (
        with_columns_once(events, _description=description)
        .withColumns(
            {
                "updated_fields": F.col("_description.updatedFields"),
                "removed_fields": F.coalesce(removed, F.array()),
            }
        )
        .drop("_description", "update_description")
    )


def _parse_sort_keys(key_order: KeyOrder) -> Column:
    keys = F.col("sort_keys")
    if key_order == KeyOrder.NUMERIC:
        return F.transform(
            parse_well_formed(keys, ArrayType(VariantType())), to_integer
        )
    # Fast path: nearly all sort keys are two plain integers, which are cheaper to split than to parse as JSON.
    digits = F.btrim(keys, F.lit("[]"))
    pair = F.array(
        F.substring_index(digits, ",", 1), F.substring_index(digits, ",", -1)
    )
    return F.when(keys.rlike(_PLAIN_SORT_KEYS_PATTERN), pair).otherwise(
        parse_well_formed(keys, ArrayType(StringType()))
    )


def _log_position(first_key: Column, second_key: Column) -> Column:
    return nulls_last(first_key, second_key, "uuid", "read_ts")


def _get_nested_field(column: str, path: str) -> Column:
    return F.col(".".join([column, *(f"`{segment}`" for segment in path.split("."))]))


def _build_string_schema(paths: Iterable[str]) -> StructType:
    """Build a nested struct schema with a string leaf field for each dotted path."""
    children: dict[str, list[str]] = {}
    for path in paths:
        head, _, tail = path.partition(".")
        children.setdefault(head, []).append(tail)
    if any(any(tails) and not all(tails) for tails in children.values()):
        raise ValueError("A payload path cannot be read both as text and as an object.")
    return StructType(
        [
            StructField(
                head, _build_string_schema(tails) if all(tails) else StringType()
            )
            for head, tails in children.items()
        ]
    )
