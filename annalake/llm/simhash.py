"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each half of a 64-bit fingerprint indexes a hash table. Two fingerprints within the maximum distance differ by
at most about half that distance in one of their halves, so each fingerprint probes a small Hamming ball around
both halves and verifies the candidates on all 64 bits. Fingerprints are deduplicated before the search, and
large buckets are split into pages.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.arrays import map_slices, raw_bytes
from annalake.llm.bloom import FILTER_BYTES, might_contain_id
from annalake.llm.columns import (
    WHITE_SPACE,
    document_key,
    unique_column_name,
    text_or_empty,
)
from annalake.llm.groups import with_component_min
from annalake.operators.components import min_node_per_component
from annalake.operators.joins import salted_lookup
from annalake.storage.scratch import stage
from annalake.workers import ship_package

SEED = 42

_SEGMENTS, _SEGMENT_BITS = 2, 32
_SHINGLE_BATCH_SIZE = 1 << 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float32)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, page_size: int = 256
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its group.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes of the text's shingles, duplicates included. A text with fewer than
    `shingle_words` words is one shingle, and a null or blank text has fingerprint zero. Groups are the connected
    components of fingerprints that differ in at most `max_distance` bits. A row with a null id is grouped like
    any other, and its `component_id` is null only if all ids in its group are null. `page_size` affects only
    how the work is partitioned.
    """
    members, groups = _group_fingerprints(docs, shingle_words, max_distance, page_size)
    return salted_lookup(members, groups, ["node"], "document", "inner").select(
        "document.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("smallest.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = 256,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `simhash_groups`, breaking ties arbitrarily.

    A Bloom filter over the ids with dropped rows lets nearly all other texts skip the shuffle. Allow one byte
    of `filter_bytes` for each such id; a smaller filter gives the same result but shuffles more texts.
    """
    members, groups = _group_fingerprints(docs, shingle_words, max_distance, page_size)
    representatives = stage(
        groups.where(F.col("own") == F.col("smallest")).select("own.document")
    )
    maybe_affected = might_contain_id(
        _find_ids_with_dropped_rows(members, representatives), filter_bytes
    )
    return docs.where(~maybe_affected).union(
        _select_representatives(docs.where(maybe_affected), representatives)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text. Texts must be non-null."""
    words = pc.ascii_split_whitespace(pc.ascii_trim(pc.ascii_lower(texts), WHITE_SPACE))
    # With a space after every word, each shingle is a contiguous byte range. A blank text has one empty word.
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, byte_offsets = raw_bytes(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    data, word_offsets = data.tobytes(), words.offsets.to_numpy()
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, 1) * (
        np.diff(byte_offsets[word_offsets]) > 1
    )
    shingle_ends = np.cumsum(n_shingles)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, shingle_ends[-1], _SHINGLE_BATCH_SIZE):
        indices = np.arange(
            batch_start, min(batch_start + _SHINGLE_BATCH_SIZE, shingle_ends[-1])
        )
        row_ids = np.searchsorted(shingle_ends, indices, "right")
        first_word = indices + (word_offsets[:-1] - shingle_ends + n_shingles)[row_ids]
        stops = (
            byte_offsets[first_word + np.minimum(n_words, shingle_words)[row_ids]] - 1
        )
        shingles = [
            data[start:stop]
            for start, stop in zip(byte_offsets[first_word].tolist(), stops.tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        bit_counts[row_ids[0] : row_ids[-1] + 1] += _count_set_bits(
            hashes, row_ids - row_ids[0]
        )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return edges that yield the same connected components as all fingerprint pairs within `max_distance`.

    `nodes` must be a single materialised column of distinct fingerprints.
    """
    ship_package(nodes.sparkSession)
    probes = _generate_probes(nodes.toDF("node"), max_distance)
    bucket_sizes = (
        probes.where("is_home").groupBy("bucket").agg(F.count("*").alias("size"))
    )
    hits = stage(salted_lookup(probes, bucket_sizes, ["bucket"], "node", "inner"))

    n_pages = F.ceil(F.col("size") / page_size)
    entries = hits.where("is_home").withColumn(
        "page", F.pmod(F.xxhash64("node"), n_pages)
    )
    pages = entries.groupBy("bucket", "page").agg(
        F.collect_list("node").alias("entries")
    )
    page_probes = hits.where(~F.col("is_home") | (F.col("size") > 1)).select(
        "node", "bucket", F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("page")
    )
    candidates = salted_lookup(
        page_probes, pages, ["bucket", "page"], "node", "inner"
    ).select("node", "entries")
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "node long, neighbour long",
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and group the fingerprints into connected components.

    The first result holds each row's `document` key and fingerprint (`node`). The second has one row per
    fingerprint, with its minimum document (`own`) and the minimum document of its component (`smallest`).
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative.")
    fingerprint = map_slices(
        docs.sparkSession,
        text_or_empty(),
        partial(fingerprints, shingle_words=shingle_words),
        "long",
    )
    members = stage(
        docs.select(document_key().alias("document"), fingerprint.alias("node"))
    )
    min_document = F.min(
        F.struct(F.isnull("document.doc_id").alias("nameless"), "document")
    )
    groups = stage(members.groupBy("node").agg(min_document.alias("own")))
    edges = find_hamming_edges(groups.select("node"), max_distance, page_size)
    return members, with_component_min(
        groups.withColumn("smallest", F.col("own")), edges
    )


def _find_ids_with_dropped_rows(
    members: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the ids that have more rows in `members` than in `representatives`."""
    input_rows = members.select("document.doc_id", F.lit(1).alias("rows"))
    deltas_by_id = input_rows.union(
        representatives.select("document.doc_id", F.lit(-1))
    ).groupBy("doc_id")
    return (
        deltas_by_id.agg(F.sum("rows").alias("lost"))
        .where(F.col("lost") > 0)
        .select("doc_id")
    )


def _select_representatives(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return one row of `docs` for each matching `document` key in `representatives`."""
    key = unique_column_name(docs, "document")
    # Join on JSON: a staged struct differs in nullability, and casting to it would shuffle the texts a second time.
    deduplicated = docs.withColumn(key, F.to_json(document_key())).dropDuplicates([key])
    return deduplicated.join(
        representatives.select(F.to_json("document").alias(key)), key, "left_semi"
    ).drop(key)


def _count_set_bits(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Count how many of each row's hashes have each bit set, using per-byte histograms. Row ids start at 0."""
    bin_offsets = 256 * row_ids
    n_bins = 256 * (row_ids[-1] + 1)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=n_bins)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    counts = [
        histogram.reshape(-1, 256).astype(np.float32) @ _BITS_OF_BYTE
        for histogram in histograms
    ]
    return np.hstack(counts).astype(np.int64)


def _generate_probes(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Pair each `node` with every `bucket` in the Hamming balls around its segments; `is_home` flags its own.

    If every segment differed in more bits than its radius, the total would exceed `max_distance`.
    When two buckets are within each other's radius, only the higher one probes the lower.
    """
    # Buckets and probe masks hold the segment index in their high bits, above the segment value or the bits to flip.
    probe_masks = [
        (segment << _SEGMENT_BITS) + sum(1 << bit for bit in flipped_bits)
        for segment in range(_SEGMENTS)
        for n_flips in range((max_distance - segment) // _SEGMENTS + 1)
        for flipped_bits in combinations(range(_SEGMENT_BITS), n_flips)
    ]
    value_mask = (1 << _SEGMENT_BITS) - 1
    value = F.expr(
        f"shiftrightunsigned(node, int(shiftright(step, {_SEGMENT_BITS})) * {_SEGMENT_BITS}) & {value_mask}"
    )
    bucket = value.bitwiseXOR(F.col("step"))
    probes = nodes.withColumn(
        "step", F.explode(F.from_json(F.lit(str(probe_masks)), "array<long>"))
    )
    return probes.where(bucket.bitwiseAND(value_mask) <= value).select(
        "node",
        bucket.alias("bucket"),
        (F.col("step").bitwiseAND(value_mask) == 0).alias("is_home"),
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by full Hamming distance, yielding at most one edge per fingerprint per batch."""
    for batch in batches:
        queries = np.repeat(
            batch["node"].to_numpy(), batch["entries"].value_lengths().to_numpy()
        )
        candidates = batch["entries"].flatten().to_numpy()
        is_match = (
            np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
        )
        nodes, indices = np.unique(
            np.append(queries[is_match], candidates[is_match]), return_inverse=True
        )
        roots = nodes[min_node_per_component(*np.split(indices, 2), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]}
        )
