"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of every order.
The weights depend on the frequency of the token's context. They are fitted by expectation-maximisation on
the deleted split: training texts that are excluded from the counts during fitting and restored for scoring.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.llm.columns import text_or_empty
from annalake.llm.ngram_counts import DELETED, RETAINED, UNSEEN, Block, CorpusCounts

MAX_ORDER = 3

# A bucket encodes the order of the longest observed context and the log2 of that context's count.
_OCTAVES = 64
# For fitting, estimates are quantised in log2 steps of 0.5 below a token's maximum; the last step represents zero.
_STEPS_PER_OCTAVE, _STEPS = 2, 40
_EM_ITERATIONS = 100
_BASE_SMOOTHING = 0.1

_RESULT_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    deleted_share: float = 0.1,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on all documents that are not `held_out`, then score every document.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased and one end token appended. Returns one row
    per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under a unigram baseline with add-0.1 smoothing), `score` (log10 probability
    under the model) and `perplexity`. Out-of-vocabulary words are treated as a single unknown token.

    `deleted_share` is the fraction of training texts used to fit the weights. They are selected by a hash of the
    text, so duplicates cannot leak across the split. A null text is treated as empty and a null `held_out` as
    false. Duplicate rows are counted separately. Without training texts all words are unknown and both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    is_deleted = F.pmod(F.xxhash64(text_or_empty()), 1 << 30) < deleted_share * (
        1 << 30
    )
    split = F.when(held_out, UNSEEN).when(is_deleted, DELETED).otherwise(RETAINED)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), split.alias("part")
    )
    corpus = CorpusCounts.of(texts, order, block_bytes)
    weights = _fit_weights(corpus, order)
    n_tokens = corpus.train_tokens
    vocab_size = corpus.vocabulary

    def score_block(block: Block, counts: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _estimate_probabilities(
            block, counts, n_tokens, vocab_size
        )
        probs = sum(
            weights[:, level][buckets] * estimate
            for level, estimate in enumerate(estimates)
        )
        baseline_probs = (counts[0] + _BASE_SMOOTHING) / (
            n_tokens + _BASE_SMOOTHING * (vocab_size + 1)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": np.full(len(block.starts), block.part == UNSEEN),
                "n_tokens": np.diff(block.starts, append=len(block.tokens)),
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(block.starts), n_tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), block.starts),
                "score": np.add.reduceat(np.log10(probs), block.starts),
            }
        )

    scores = corpus.map_blocks(score_block, _RESULT_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit each bucket's maximum-likelihood weights by EM, given rows of estimates and their token counts.

    Every order with an observed context gets a pseudo-count of one, so no probability becomes zero. An empty
    bucket inherits the weights of the next lower-frequency bucket of the same order.
    """
    n_levels = estimates.shape[1]
    has_context = (
        np.arange(n_levels) <= np.arange(n_levels * _OCTAVES)[:, None] // _OCTAVES
    )
    weights = has_context / has_context.sum(1, keepdims=True)
    for _ in range(_EM_ITERATIONS):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (tokens / responsibilities.sum(1))[:, None]
        expected_counts = has_context + np.column_stack(
            [
                np.bincount(buckets, column, len(weights))
                for column in responsibilities.T
            ]
        )
        weights = expected_counts / expected_counts.sum(1, keepdims=True)
    for bucket in np.setdiff1d(np.arange(len(weights)), buckets):
        if bucket % _OCTAVES:
            weights[bucket] = weights[bucket - 1]
    return weights


def _fit_weights(corpus: CorpusCounts, order: int) -> np.ndarray:
    """Fit the weights to a fixed-size histogram of the deleted split's tokens, by bucket and quantised estimates."""
    histogram_shape = ((order + 1) * _OCTAVES, *[_STEPS + 1] * (order + 1))
    n_tokens = corpus.retained_tokens
    vocab_size = corpus.vocabulary

    def build_histogram(block: Block, counts: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _estimate_probabilities(
            block, counts, n_tokens, vocab_size
        )
        max_estimate = reduce(np.maximum, estimates)
        min_ratio = 2.0 ** (-_STEPS / _STEPS_PER_OCTAVE)
        log_ratios = (
            -np.log2(np.maximum(estimate / max_estimate, min_ratio))
            for estimate in estimates
        )
        steps = [
            np.rint(_STEPS_PER_OCTAVE * log_ratio).astype(np.int8)
            for log_ratio in log_ratios
        ]
        cells, cell_counts = np.unique(
            np.ravel_multi_index([buckets, *steps], histogram_shape), return_counts=True
        )
        return pa.table({"cell": cells, "n": cell_counts})

    cell_totals = (
        corpus.map_deleted_blocks(build_histogram, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    histogram = cell_totals.toArrow().sort_by("cell")
    buckets, *steps = np.unravel_index(histogram["cell"].to_numpy(), histogram_shape)
    steps = np.column_stack(steps)
    return mixture_weights(
        buckets,
        (steps < _STEPS) * 2.0 ** (-steps / _STEPS_PER_OCTAVE),
        histogram["n"].to_numpy(),
    )


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], tokens: int, vocabulary: int
) -> tuple[np.ndarray, list]:
    """Return each token's bucket and its probability under the uniform distribution and each n-gram order."""
    estimates = [1 / (vocabulary + 1), counts[0] / max(tokens, 1)]
    buckets = np.full(len(block.tokens), _OCTAVES if tokens else 0, np.int16)
    # The block's last token is an end token, so its count equals the number of documents and of start contexts.
    n_documents = counts[0][-1]
    for level in range(1, len(counts)):
        context_counts = np.roll(counts[level - 1], 1)
        context_counts[block.starts] = n_documents
        is_seen = context_counts > 0
        context_counts[~is_seen] = 1
        estimates.append(counts[level] / context_counts)
        np.copyto(
            buckets,
            (level + 1) * _OCTAVES + np.log2(context_counts).astype(np.int16),
            where=is_seen,
        )
    return buckets, estimates
