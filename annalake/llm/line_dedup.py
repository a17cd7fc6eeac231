"""Deduplicate lines across documents to remove boilerplate such as menus, notices and footers.

Bloom filters over the hashes of all lines identify candidate duplicates. Only those are shuffled and
verified by exact text comparison. Another filter over the ids of the affected documents lets nearly
all other documents skip the join with the lines to drop.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.arrays import hashes_of, map_slices
from annalake.llm.bloom import FILTER_BYTES, DuplicateBloomFilter, might_contain_id
from annalake.llm.columns import (
    WHITE_SPACE,
    document_key,
    unique_column_name,
    text_or_empty,
)
from annalake.operators.columns import with_columns_once
from annalake.operators.joins import salted_lookup
from annalake.storage.scratch import stage

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def drop_duplicate_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: str = "largest",
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least `min_chars` code points that occurs under at least `min_documents` distinct
    ids is retained only in the document with the 'largest' or 'smallest' `doc_id`, as set by `keep`.

    `filter_bytes` caps the size of each Bloom filter sent to the executors. Allow one byte per distinct
    duplicate line; a smaller filter gives the same result but shuffles more lines.

    All input rows are returned. A null or empty text counts as one empty line and is unchanged. Rows with the
    same id count as one document, as do all rows with a null id, which never retain a duplicate line.
    """
    if min_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "A line repeats in two or more documents, and the 'smallest' or 'largest' id keeps it."
        )
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    broadcast_filter = spark.sparkContext.broadcast(
        DuplicateBloomFilter.build(
            texts,
            lambda batch: hashes_of(_extract_long_lines(batch, min_chars)["key"]),
            filter_bytes,
        )
    )
    candidates_col = map_slices(
        spark,
        text_or_empty(),
        lambda batch: _find_candidate_lines(batch, min_chars, broadcast_filter),
        "array<struct<line:int,key:string>>",
    )
    candidate_lines = stage(
        docs.select(document_key().alias("document"), F.inline(candidates_col))
    )
    lines_to_drop = stage(_find_lines_to_drop(candidate_lines, min_documents, keep))
    may_be_affected = might_contain_id(
        lines_to_drop.select("document.doc_id"), filter_bytes
    )
    n_lines = F.size(F.split(text_or_empty(), "\n")).cast("long")
    docs_with_counts = docs.withColumns(
        {"n_lines": n_lines, "n_dropped": F.lit(0).cast("long")}
    )
    return docs_with_counts.where(~may_be_affected).union(
        _remove_lines(docs_with_counts.where(may_be_affected), lines_to_drop)
    )


def _extract_long_lines(texts: pa.Array, min_chars: int) -> pa.RecordBatch:
    """Return the `row` index, `line` number and `key` of each line whose key has at least `min_chars` code points."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
    row_indices = lines.value_parent_indices().to_numpy()
    line_numbers = (
        np.arange(len(keys)) - lines.offsets.to_numpy()[row_indices]
    ).astype(np.int32)
    keyed_lines = pa.record_batch(
        {"row": row_indices, "line": line_numbers, "key": keys}
    )
    return keyed_lines.filter(pc.greater_equal(pc.utf8_length(keys), min_chars))


def _find_candidate_lines(
    texts: pa.Array, min_chars: int, broadcast_filter: Broadcast
) -> pa.ListArray:
    """For each text, return the number and key of every line the Bloom filter flags as a possible duplicate."""
    lines = _extract_long_lines(texts, min_chars)
    lines = lines.filter(broadcast_filter.value.may_repeat(hashes_of(lines["key"])))
    offsets = np.searchsorted(lines["row"].to_numpy(), np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, lines.select(["line", "key"]).to_struct_array()
    )


def _find_lines_to_drop(
    candidate_lines: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return each affected `document` with the line numbers to drop."""
    doc_id = F.col("document.doc_id")
    duplicate_keys = (
        candidate_lines.groupBy("key")
        .agg(
            F.count_distinct(F.struct(doc_id)).alias("holders"),
            _KEEP_AGGREGATES[keep](doc_id).alias("keeper"),
        )
        .where(F.col("holders") >= min_documents)
    )
    duplicate_lines = salted_lookup(
        candidate_lines, duplicate_keys, ["key"], F.struct("document", "line"), "inner"
    )
    lines_to_drop = duplicate_lines.where(~doc_id.eqNullSafe(F.col("keeper")))
    return lines_to_drop.groupBy("document").agg(F.collect_set("line").alias("lines"))


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    doc_key_col, drop_indices_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "dropped", "lines")
    )
    joined = docs.join(
        lines_to_drop.toDF(doc_key_col, drop_indices_col),
        document_key() == F.col(doc_key_col),
        "left",
    )
    docs_with_lines = with_columns_once(
        joined,
        **{
            lines_col: F.when(
                F.isnotnull(drop_indices_col), F.split(text_or_empty(), "\n")
            )
        }
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), drop_indices_col
    )
    deduplicated_text = F.array_join(
        F.transform(
            retained_indices, lambda line_number: F.get(lines_col, line_number)
        ),
        "\n",
    )
    text = F.when(F.isnotnull("text"), F.coalesce(deduplicated_text, "text"))
    n_dropped = F.coalesce(F.array_size(drop_indices_col), F.lit(0)).cast("long")
    return docs_with_lines.withColumns({"text": text, "n_dropped": n_dropped}).drop(
        doc_key_col, drop_indices_col, lines_col
    )
