"""Distributed n-gram counting for every token of a corpus, without collecting the full count table on any node.

Texts are tokenised into blocks of bounded size. Each block sends its distinct n-grams, as 64-bit hashes with
partial counts, to the shards that own them. Each shard sums the counts and returns the totals to each block in
request order. This pre-aggregation limits skew: even a frequent n-gram has one entry per block. A block's entries
for a shard are shuffled as one packed row, so there are never more rows than entries, and far fewer with few shards.
Blocks and responses are materialised, so a retried task reads the same data.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.llm.arrays import find_runs, hash_range_index, hashes_of, slice_by_bytes
from annalake.llm.varints import pack_runs, unpack_runs
from annalake.storage.scratch import stage_and_measure
from annalake.workers import ship_package

# Corpus splits: training texts whose counts are retained or deleted (held out) for fitting, and lookup-only texts.
RETAINED, DELETED, UNSEEN = range(3)

# Limits the number of entries per shard to roughly the number of words in a block.
_BYTES_PER_ENTRY = 6
# Approximate sections per block. Tokenising and scoring run per section, as they need far more memory than the block.
_SECTIONS = 8

_BLOCK_SCHEMA = (
    "part long, n_tokens long, doc_ids array<long>, words binary, tokens binary"
)
_REQUEST_SCHEMA = (
    "order long, shard int, block long, part long, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "block long, part long, order long, shard int, trained binary, retained binary, vocabulary long"


@dataclass(frozen=True)
class Block:
    """Tokenised documents from a single corpus split."""

    part: int
    doc_ids: pa.Array
    # The hash of the end token, followed by the hashes of the distinct words.
    words: np.ndarray
    # The concatenated tokens of all documents, as indices into `words`.
    tokens: np.ndarray

    @classmethod
    def tokenise(cls, part: int, docs: pa.RecordBatch) -> Block:
        split = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
        is_word = pc.binary_length(split.values).to_numpy() > 0
        words = split.values.filter(is_word).dictionary_encode()
        ends = split.offsets.to_numpy()[1:]
        tokens = np.insert(
            words.indices.to_numpy() + 1,
            ends - np.searchsorted(np.flatnonzero(~is_word), ends),
            0,
        )
        return cls(
            part,
            docs["doc_id"],
            np.append(hashes_of(pa.array([""])), hashes_of(words.dictionary)),
            tokens,
        )

    @classmethod
    def joined(cls, sections: list[Block]) -> Block:
        words = pa.array(
            np.concatenate([section.words for section in sections])
        ).dictionary_encode()
        index_maps = np.split(
            words.indices.to_numpy(),
            np.cumsum([len(section.words) for section in sections]),
        )
        tokens = np.concatenate(
            [
                index_map[section.tokens]
                for section, index_map in zip(sections, index_maps)
            ]
        )
        doc_ids = pa.concat_arrays([section.doc_ids for section in sections])
        return cls(sections[0].part, doc_ids, words.dictionary.to_numpy(), tokens)

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, row_index: int) -> Block:
        words = np.frombuffer(rows["words"][row_index].as_py(), np.uint64)
        tokens = unpack_runs(rows["tokens"].slice(row_index, 1))[0].astype(np.int32)
        return cls(
            rows["part"][row_index].as_py(),
            rows["doc_ids"][row_index].values,
            words,
            tokens,
        )

    def to_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "part": [self.part],
                "n_tokens": [len(self.tokens)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(self.doc_ids)], self.doc_ids
                ),
                "words": [self.words.tobytes()],
                "tokens": pack_runs(self.tokens, np.array([0, len(self.tokens)])),
            }
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return np.append(0, np.flatnonzero(self.tokens[:-1] == 0) + 1)

    def sections(self) -> Iterator[tuple[Block, slice]]:
        """Split the block at document boundaries, yielding each section and its slice of the block's tokens."""
        bounds = np.append(self.starts, len(self.tokens))
        for start, end in pairwise(
            np.unique(
                np.searchsorted(bounds, np.linspace(0, bounds[-1], _SECTIONS + 1))
            )
        ):
            span = slice(bounds[start], bounds[end])
            yield Block(
                self.part, self.doc_ids[start:end], self.words, self.tokens[span]
            ), span

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1 to `order`, yield the sorted distinct hashes and the index of the n-gram ending at each token."""
        unique_hashes, inverse = _unique_in_place(self.words.copy())
        inverse = inverse[self.tokens]
        yield unique_hashes, inverse
        for _ in range(1, order):
            hashes = np.roll(_mix_hashes(unique_hashes)[inverse], 1)
            # Reset the context so that n-grams do not cross document boundaries.
            hashes[self.starts] = 0
            hashes += self.words[self.tokens]
            unique_hashes, inverse = _unique_in_place(hashes)
            yield unique_hashes, inverse


# Takes a block of whole documents and, for each order, the count of the n-gram ending at each token.
BlockFunction = Callable[[Block, list[np.ndarray]], pa.Table]


@dataclass(frozen=True)
class CorpusCounts:
    """The materialised blocks of a corpus and the aggregated counts of their n-grams."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    train_tokens: int
    retained_tokens: int
    # The number of distinct training tokens.
    vocabulary: int

    @classmethod
    def of(cls, docs: DataFrame, order: int, block_bytes: int) -> CorpusCounts:
        """Count all n-grams up to `order` in a DataFrame with `doc_id`, non-null `text` and `part` columns."""
        ship_package(docs.sparkSession)
        tokenised = docs.mapInArrow(
            partial(_build_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
        )
        blocks, totals = stage_and_measure(
            tokenised.withColumn("block", F.monotonically_increasing_id()),
            asking=F.sum("n_tokens"),
            trained=F.sum(F.when(F.col("part") != UNSEEN, F.col("n_tokens"))),
            retained=F.sum(F.when(F.col("part") == RETAINED, F.col("n_tokens"))),
        )
        shards = math.ceil((totals["asking"] or 1) * _BYTES_PER_ENTRY / block_bytes)
        requests = blocks.mapInArrow(
            partial(_build_count_requests, order=order, shards=shards), _REQUEST_SCHEMA
        )
        aggregated = requests.groupBy("order", "shard").applyInArrow(
            _aggregate_shard_counts, _RESPONSE_SCHEMA
        )
        responses, stats = stage_and_measure(aggregated, vocabulary=F.sum("vocabulary"))
        return cls(
            blocks,
            responses,
            order,
            totals["trained"] or 0,
            totals["retained"] or 0,
            stats["vocabulary"] or 0,
        )

    def map_blocks(self, func: BlockFunction, schema: str) -> DataFrame:
        """Apply `func` to all documents, using the counts from all training texts."""
        return self._map(F.lit(True), "trained", func, schema)

    def map_deleted_blocks(self, func: BlockFunction, schema: str) -> DataFrame:
        """Apply `func` to the documents in the deleted split, using the counts from the retained split."""
        return self._map(F.col("part") == DELETED, "retained", func, schema)

    def _map(
        self, condition: Column, counts_column: str, func: BlockFunction, schema: str
    ) -> DataFrame:
        order = self.order

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = Block.from_row(row, 0), []
            for ngram_order, (_, inverse) in enumerate(block.ngrams(order), 1):
                packed = responses.filter(pc.field("order") == ngram_order).sort_by(
                    "shard"
                )[counts_column]
                counts.append(unpack_runs(packed)[0].view(np.int64)[inverse])
            return pa.concat_tables(
                func(section, [c[span] for c in counts])
                for section, span in block.sections()
            )

        blocks = self.blocks.where(condition)
        responses = self.answers.where(condition).select(
            "block", "order", "shard", counts_column
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in slice_by_bytes(batch["text"], block_bytes // _SECTIONS)
        ):
            for part in chunk["part"].unique().to_pylist():
                docs = chunk.filter(pc.equal(chunk["part"], part))
                buffers[part].append(Block.tokenise(part, docs))
                buffered_bytes[part] += docs.nbytes
                if buffered_bytes[part] >= block_bytes:
                    yield Block.joined(buffers.pop(part)).to_row()
                    del buffered_bytes[part]
    for sections in buffers.values():
        yield Block.joined(sections).to_row()


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            block = Block.from_row(batch, row_index)
            for ngram_order, (hashes, inverse) in enumerate(block.ngrams(order), 1):
                counts = np.bincount(inverse, minlength=len(hashes)) * (
                    block.part != UNSEEN
                )
                shard_ids, bounds = find_runs(hash_range_index(hashes, shards))
                # Delta-encode the sorted hashes to reduce their size. The encoding restarts from zero for each shard.
                deltas = np.diff(hashes, prepend=np.uint64(0))
                deltas[bounds[:-1]] = hashes[bounds[:-1]]
                yield pa.record_batch(
                    {
                        "order": np.full(len(shard_ids), ngram_order),
                        "shard": shard_ids,
                        "block": np.full(len(shard_ids), block_id),
                        "part": np.full(len(shard_ids), block.part),
                        "keys": pack_runs(deltas, bounds),
                        "counts": pack_runs(counts, bounds),
                    }
                )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return the total counts for each request to a shard, with its training vocabulary size in the first row."""
    key_ids, bounds = _assign_key_ids(requests["keys"])
    sizes = np.diff(bounds)
    parts = requests["part"].to_numpy()
    counts = unpack_runs(requests["counts"])[0].astype(np.float64)
    train_counts = np.bincount(key_ids, counts)
    retained_counts = np.bincount(key_ids, counts * np.repeat(parts == RETAINED, sizes))

    fitting_counts = retained_counts[key_ids[np.repeat(parts == DELETED, sizes)]]
    vocab_size = (
        np.count_nonzero(train_counts) if requests["order"][0].as_py() == 1 else 0
    )
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "part", "order", "shard")},
            "trained": pack_runs(train_counts[key_ids], bounds),
            "retained": pack_runs(
                fitting_counts, np.append(0, np.cumsum(sizes * (parts == DELETED)))
            ),
            "vocabulary": vocab_size * (np.arange(len(sizes)) == 0),
        }
    )


def _assign_key_ids(packed_keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded keys and return an id per entry, shared by equal n-grams, and the request offsets."""
    keys, bounds = unpack_runs(packed_keys)
    np.cumsum(keys, out=keys)
    keys[bounds[1] :] -= np.repeat(keys[bounds[1:-1] - 1], np.diff(bounds[1:]))
    return _unique_in_place(keys)[1], bounds


def _unique_in_place(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `np.unique` with `return_inverse=True`, but sorts `values` in place to use a third of the memory."""
    sort_indices = np.argsort(values)
    inverse = np.empty(len(values), np.int32)
    values.sort()
    is_first = np.append(True, values[1:] != values[:-1])
    inverse[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return values[is_first], inverse


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a non-linear bijection that makes n-gram hashes depend on word order."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)
