"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2013).

Each vector's signature is its nearest pivots in order, and it is added to the inverted lists of the first few.
Two vectors in the same list are candidates if their signatures share enough pivots, and candidates are
verified by cosine similarity. Long lists are split into pages, and each page pair is processed as one group.
A group returns one row per linked vector, not per pair, so output stays small for large duplicate clusters.

The lists store only a sketch of each vector: its quantised projection onto a few orthogonal axes. Projection
never increases distances, so candidates whose sketches are too far apart can be pruned, and a full vector
is shuffled only to the page pairs in which it still has a candidate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.llm.arrays import raw_bytes
from annalake.llm.columns import with_struct_fields
from annalake.llm.groups import with_component_min
from annalake.operators.components import min_node_per_component
from annalake.operators.joins import salted_lookup
from annalake.storage.scratch import stage, stage_and_measure
from annalake.workers import ship_package

_COSINE_BATCH_SIZE = 1 << 22
# A sketch has one signed byte per _COMPONENTS_PER_AXIS dimensions; a coordinate of 1 is quantised to _SKETCH_SCALE.
_COMPONENTS_PER_AXIS, _SKETCH_SCALE = 4, 127

_INVERTED_LIST_KEY = ("label", "width", "pivot")
_PAGE_PAIR_KEY = (*_INVERTED_LIST_KEY, "low", "high")


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. More lists per vector or fewer required shared pivots increase both recall and cost."""

    # Number of nearest pivots in a vector's signature, and number of inverted lists the vector is added to.
    described_by: int = 12
    listed_under: int = 6
    min_shared: int = 4
    # Pivots come from a sample of `listed_under` * sqrt(largest label size) vectors, capped at this many bytes.
    max_sample_bytes: int = 32 << 20
    page_size: int = 1024


@dataclass(frozen=True)
class _Landmarks:
    """Pivots and sketch axes for vectors of a given dimension. Neither has more rows than the source sample."""

    pivots: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, max_cosine: float) -> _Landmarks:
        principal_axes = np.linalg.svd(
            unit_vectors - unit_vectors.mean(0), full_matrices=False
        ).Vh
        return cls(
            _select_separated_pivots(unit_vectors, max_cosine),
            principal_axes[: math.ceil(unit_vectors.shape[1] / _COMPONENTS_PER_AXIS)],
        )

    def nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        distances = -unit_vectors.astype(np.float32) @ self.pivots.T
        k = min(k, len(self.pivots))
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(
            np.take_along_axis(distances, top_k, 1), axis=1, kind="stable"
        )
        return np.take_along_axis(top_k, order, 1).astype(np.int32)

    def sketch(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.rint(unit_vectors @ self.axes.T * _SKETCH_SCALE).astype(np.int8)


def embedding_groups(
    vectors: DataFrame, min_cosine: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster vectors by linking those with the same label and a cosine similarity of at least `min_cosine`.

    Expects the columns `vec_id`, `embedding` and `label`. Returns one row per input row: `vec_id`, `n_links`
    (number of directly linked rows), `component_id` (the minimum id in its connected component) and `kept`
    (whether the row has that id). Similarity is computed in double precision. Pairs below the threshold are
    never linked; the index may miss a few pairs above it, but never identical vectors.

    A row is not linked if its id or label is null, or its vector is null, zero, or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows count as separate, linked vectors.
    """
    ship_package(vectors.sparkSession)
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long"), "label", "embedding", _node_id().alias("node")
    )
    distinct_vectors, metrics = stage_and_measure(
        keyed_vectors.where(F.isnotnull("node"))
        .groupBy("node", "label", "embedding")
        .agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies")),
        width=F.max(F.size("embedding")),
    )
    landmarks_by_dim = _choose_landmarks(
        distinct_vectors, metrics["rows"], metrics["width"] or 1, min_cosine, index
    )
    matches = stage(
        _find_similar_vectors(
            _index_vectors(distinct_vectors, landmarks_by_dim, index.described_by),
            min_cosine,
            index,
        )
    )

    nodes = with_component_min(
        distinct_vectors.select("node", "smallest", "copies"),
        matches.select("node", "neighbour"),
    )
    node_stats = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    members = salted_lookup(
        stage(keyed_vectors.select("vec_id", "node")), node_stats, ["node"], "vec_id"
    )
    component_id = F.coalesce("smallest", "vec_id")
    return members.select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _node_id() -> Column:
    """Return a 128-bit hash of the label and embedding, or null for a row that cannot be linked."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (
        F.hex(F.xxhash64(F.lit(salt), "label", "embedding")) for salt in ("high", "low")
    )
    return F.when(is_valid, F.concat_ws("-", *hashes))


def _choose_landmarks(
    distinct_vectors: DataFrame,
    n_vectors: int,
    max_dim: int,
    min_cosine: float,
    index: PivotIndex,
) -> dict[int, _Landmarks]:
    """Compute landmarks from a bounded sample, keyed by vector dimension."""
    max_label_size = (
        distinct_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    sample_size = min(
        math.ceil(index.listed_under * math.sqrt(max_label_size)),
        max(1, index.max_sample_bytes // (4 * max_dim)),
    )
    sample = (
        distinct_vectors.where(
            F.pmod(F.xxhash64("node"), max(n_vectors, 1)) < 2 * sample_size
        )
        .orderBy("node")
        .limit(sample_size)
    )
    embeddings = sample.select("embedding").toArrow()["embedding"].combine_chunks()
    # Near-duplicates would rank closely spaced pivots inconsistently, so separate pivots by 3x the threshold angle.
    max_cosine = math.cos(min(3 * math.acos(min_cosine), math.pi / 3))
    dims = embeddings.value_lengths().to_numpy()
    return {
        int(dim): _Landmarks.of(
            _l2_normalise(embeddings.filter(dims == dim)), max_cosine
        )
        for dim in np.unique(dims)
    }


def _select_separated_pivots(candidates: np.ndarray, max_cosine: float) -> np.ndarray:
    """Greedily select, in order, the candidates whose similarity to every earlier pivot is below `max_cosine`."""
    pivots = np.empty(candidates.shape, np.float32)
    n_pivots = 0
    for batch in np.array_split(
        candidates.astype(np.float32), math.ceil(len(candidates) / 128)
    ):
        batch_start = n_pivots
        for candidate in batch[(batch @ pivots[:n_pivots].T < max_cosine).all(1)]:
            if (pivots[batch_start:n_pivots] @ candidate < max_cosine).all():
                pivots[n_pivots] = candidate
                n_pivots += 1
    return pivots[:n_pivots]


def _index_vectors(
    distinct_vectors: DataFrame,
    landmarks_by_dim: dict[int, _Landmarks],
    signature_length: int,
) -> DataFrame:
    """Stage each distinct vector with a compact surrogate key `number`, its nearest `pivots` in order and its `sketch`.

    Vectors whose dimension has no landmarks get a single inverted list and empty sketches, which prune nothing.
    """
    broadcast_landmarks = distinct_vectors.sparkSession.sparkContext.broadcast(
        landmarks_by_dim
    )

    @F.arrow_udf("pivots array<int>, sketch binary")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        signatures = [np.zeros(1, np.int32)] * len(embeddings)
        sketches = [b""] * len(embeddings)
        for dim, landmarks in broadcast_landmarks.value.items():
            rows, batch_size = np.flatnonzero(dims == dim), max(
                1, _COSINE_BATCH_SIZE // len(landmarks.pivots)
            )
            for batch_rows in (
                rows[start : start + batch_size]
                for start in range(0, len(rows), batch_size)
            ):
                unit_vectors = _l2_normalise(embeddings.take(batch_rows))
                for row, pivots, sketch in zip(
                    batch_rows,
                    landmarks.nearest(unit_vectors, signature_length),
                    landmarks.sketch(unit_vectors),
                ):
                    signatures[row], sketches[row] = pivots, sketch.tobytes()
        fields = {
            "pivots": pa.array(signatures, pa.list_(pa.int32())),
            "sketch": pa.array(sketches, pa.binary()),
        }
        return pa.record_batch(fields).to_struct_array()

    keyed_vectors = distinct_vectors.withColumns(
        {"number": F.monotonically_increasing_id(), "width": F.size("embedding")}
    )
    return stage(
        with_struct_fields(
            keyed_vectors.drop("smallest"), encode_embeddings("embedding")
        )
    )


def _find_similar_vectors(
    indexed_vectors: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return a row per page pair and linked `node`, with its count of `links` and a `neighbour` in its component."""
    page_pairs = _assign_page_pairs(
        indexed_vectors.select("number", "label", "width", "pivots", "sketch"), index
    )
    candidates = page_pairs.groupBy(*_PAGE_PAIR_KEY).applyInArrow(
        lambda page_pair: _prefilter_by_sketch(page_pair, min_cosine, index),
        "number long, pivot int, page long, low long, high long",
    )
    candidate_vectors = indexed_vectors.drop("sketch").join(stage(candidates), "number")
    return candidate_vectors.groupBy(*_PAGE_PAIR_KEY).applyInArrow(
        lambda page_pair: _verify_candidates(page_pair, min_cosine, index),
        "node string, neighbour string, links long",
    )


def _assign_page_pairs(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Assign each vector a `page` per inverted list and replicate it to every (`low`, `high`) pair with that page."""
    postings = vectors.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.listed_under))
    )
    page_counts = postings.groupBy(*_INVERTED_LIST_KEY).agg(
        F.ceil(F.count("*") / index.page_size).alias("pages")
    )
    # Staging gives Spark size statistics for the multi-page lists, so it can broadcast them when there are few.
    multi_page_lists = stage(page_counts.where(F.col("pages") > 1))
    n_pages = F.coalesce("pages", F.lit(1))
    paged = salted_lookup(
        postings, multi_page_lists, _INVERTED_LIST_KEY, "number"
    ).select(
        *postings.columns,
        F.pmod(F.xxhash64("number"), n_pages).alias("page"),
        F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("facing"),
    )
    return paged.withColumns(
        {"low": F.least("page", "facing"), "high": F.greatest("page", "facing")}
    ).drop("facing")


def _prefilter_by_sketch(
    page_pair: pa.Table, min_cosine: float, index: PivotIndex
) -> pa.Table:
    """Keep the rows of a page pair that have a candidate within the sketch distance threshold."""
    left, right, candidate_mask = _find_candidates(page_pair, index)
    sketches = (
        raw_bytes(page_pair["sketch"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(page_pair), -1)
        .astype(np.float32)
    )
    # Quantisation moves two sketches apart by at most one step per axis; the extra 1 covers floating-point error.
    max_distance = (
        _SKETCH_SCALE * math.sqrt(2 - 2 * min_cosine) + math.sqrt(sketches.shape[1]) + 1
    )
    squared_norms = np.square(sketches).sum(1)
    candidate_mask &= (
        squared_norms[left, None]
        + squared_norms[right]
        - 2 * sketches[left] @ sketches[right].T
        <= max_distance**2
    )
    candidate_rows = np.union1d(
        left[candidate_mask.any(1)], right[candidate_mask.any(0)]
    )
    return page_pair.select(["number", "pivot", "page", "low", "high"]).take(
        candidate_rows
    )


def _verify_candidates(
    page_pair: pa.Table, min_cosine: float, index: PivotIndex
) -> pa.Table:
    left, right, candidate_mask = _find_candidates(page_pair, index)
    unit_vectors = _l2_normalise(page_pair["embedding"])
    src, dst = np.nonzero(
        candidate_mask & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
    )
    src = left[src]
    dst = right[dst]
    copies = page_pair["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(page_pair)) + np.bincount(
        dst, copies[src], len(page_pair)
    )
    neighbours = page_pair["node"].take(
        min_node_per_component(src, dst, len(page_pair))
    )
    return pa.table(
        {
            "node": page_pair["node"],
            "neighbour": neighbours,
            "links": link_counts.astype(np.int64),
        }
    ).filter(link_counts > 0)


def _find_candidates(
    page_pair: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each page's rows with a candidate on the other page, and a mask of candidate pairs."""
    pivot, low, high = (page_pair[name][0].as_py() for name in ("pivot", "low", "high"))
    left, right = (
        np.flatnonzero(page_pair["page"].to_numpy() == page) for page in (low, high)
    )
    pivots = pc.list_flatten(page_pair["pivots"]).to_numpy().reshape(len(page_pair), -1)
    candidate_mask = _count_shared_pivots(pivots, left, right) >= min(
        index.min_shared, pivots.shape[1]
    )
    # Assign a pair that occurs in several lists to the list with the lowest pivot, so each link is counted once.
    indexed_pivots = pivots[:, : index.listed_under]
    candidate_mask &= (
        _count_shared_pivots(
            np.where(indexed_pivots < pivot, indexed_pivots, -1), left, right
        )
        == 0
    )
    if low == high:
        candidate_mask = np.triu(candidate_mask, 1)
    left_mask = candidate_mask.any(1)
    right_mask = candidate_mask.any(0)
    return left[left_mask], right[right_mask], candidate_mask[left_mask][:, right_mask]


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the non-negative pivots shared by each left and right row, using a pivot-to-row incidence matrix."""
    distinct_pivots, pivot_indices = np.unique(pivots, return_inverse=True)
    incidence = np.zeros((len(distinct_pivots), len(right)), np.uint8)
    incidence[pivot_indices[right], np.arange(len(right))[:, None]] = pivots[right] >= 0
    return sum(incidence[column] for column in pivot_indices[left].T)


def _l2_normalise(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalise non-zero vectors of equal dimension to unit-length rows, pre-scaling them to avoid overflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
