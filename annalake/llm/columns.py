"""Column helpers that are safe to use on DataFrames with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with a duplicate or null `doc_id`."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that is not a prefix of any existing column name."""
    while any(name.lower().startswith(candidate) for name in df.columns):
        candidate = f"_{candidate}"
    return candidate


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns whose lowercased name is not in `names`. Column names may contain dots and backticks."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in names
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row regardless of downstream use."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*columns_except(df, *field_names), F.inline(F.array(struct)))
