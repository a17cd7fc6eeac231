"""Tests for language model scoring of synthetic documents against a dictionary-based reference n-gram model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from annalake.llm import lm_scoring
from annalake.llm.lm_scoring import mixture_weights, score_documents
from annalake.llm.queries import language_model_scores
from annalake.llm.varints import pack_runs, unpack_runs
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    split_words,
)

BEGIN, END = "<begin here>", "<end here>"


def extract_ngrams(text: str | None, order: int):
    tokens = [BEGIN] * (order - 1) + split_words(lower_ascii(text or "")) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        suffixes = [
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for start in range(order)
        ]
        self.counts = Counter(suffixes)
        self.contexts = Counter(ngram[:-1] for ngram in suffixes)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def bucket_and_estimates(
        self, ngram: tuple, vocab_size: int
    ) -> tuple[int, list[float]]:
        suffixes = [ngram[-size:] for size in range(1, len(ngram) + 1)]
        context_counts = [
            self.contexts[suffix[:-1]]
            for suffix in suffixes
            if self.contexts[suffix[:-1]]
        ]
        estimates = [
            self.counts[suffix] / max(self.contexts[suffix[:-1]], 1)
            for suffix in suffixes
        ]
        return 64 * len(context_counts) + (
            int(math.log2(context_counts[-1])) if len(context_counts) > 1 else 0
        ), [1 / (vocab_size + 1), *estimates]

    def probability(self, ngram: tuple, weights: np.ndarray) -> float:
        bucket, estimates = self.bucket_and_estimates(ngram, self.vocabulary)
        return float(weights[bucket] @ estimates)


@pytest.fixture
def fitted(monkeypatch):
    """Capture the mixture weights of every model trained during the test."""
    captured_weights = []
    monkeypatch.setattr(
        lm_scoring,
        "mixture_weights",
        lambda *args: captured_weights.append(mixture_weights(*args))
        or captured_weights[-1],
    )
    return captured_weights


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 24), (2, 1 << 24), (3, 20_000)]
)
def test_scores_match_reference_model(spark, fitted, order, block_bytes):
    rows = [
        *make_edge_case_rows(),
        *((seed, generate_prose(seed, 150).title()) for seed in range(150)),
        (5, "words never seen before"),
    ]
    is_held_out = {doc_id: doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows}
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], order
    )
    scored_rows = score_documents(
        documents(spark, rows), F.col("doc_id") % 5 == 0, order, block_bytes=block_bytes
    ).collect()

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ngrams = extract_ngrams(text, order)
        total_tokens = model.contexts[()]
        counts = [model.counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (model.vocabulary + 1)))
            for count in counts
        )
        score = sum(math.log10(model.probability(ngram, fitted[0])) for ngram in ngrams)
        return (
            doc_id,
            is_held_out[doc_id],
            len(ngrams),
            sum(map(bool, counts)),
            total_tokens,
            base_score,
            score,
        )

    sort_kwargs = {"key": lambda row: (repr(row[0]), row[5])}
    for actual, expected in zip(
        sorted(scored_rows, **sort_kwargs),
        sorted((compute_expected_row(*row) for row in rows), **sort_kwargs),
        strict=True,
    ):
        assert actual[:5] == expected[:5] and actual[5:7] == pytest.approx(
            expected[5:], rel=1e-9
        )

    unigrams = [ngram for ngram in model.counts if len(ngram) == 1] + [
        ("any unknown word",)
    ]
    for ngram in extract_ngrams(f"{generate_prose(0, 5)} unheard of", order):
        assert sum(
            model.probability(ngram[:-1] + unigram, fitted[0]) for unigram in unigrams
        ) == pytest.approx(1)


def test_grid_fitted_weights_match_log_likelihood_of_per_token_fit(spark, fitted):
    phrases = [generate_prose(seed, 3) for seed in range(300)]
    texts = [
        " ".join(
            [*random.Random(seed).choices(phrases, k=15), generate_prose(seed, 30)]
        )
        for seed in range(300)
    ]
    docs = documents(spark, enumerate(texts))
    score_documents(docs, F.lit(False), deleted_share=0.25)
    validation_texts = {
        row.text
        for row in docs.where(F.pmod(F.xxhash64("text"), 1 << 30) < 1 << 28).collect()
    }
    model = ReferenceNgramModel(list(set(texts) - validation_texts), 2)
    vocab_size = ReferenceNgramModel(texts, 1).vocabulary
    ngrams = [ngram for text in validation_texts for ngram in extract_ngrams(text, 2)]
    buckets, estimates = map(
        np.array,
        zip(*(model.bucket_and_estimates(ngram, vocab_size) for ngram in ngrams)),
    )

    exact_weights = mixture_weights(buckets, estimates, np.ones(len(ngrams)))
    grid_loglik, exact_loglik = (
        np.log((weights[buckets] * estimates).sum(1)).mean()
        for weights in (fitted[0], exact_weights)
    )
    assert (
        grid_loglik == pytest.approx(exact_loglik, abs=0.002)
        and grid_loglik > np.log(estimates.mean(1)).mean() + 0.05
    )


def test_expectation_maximisation_recovers_per_bucket_mixture_weights():
    estimates = np.array([[0.25, 0.7, 0], [0.25, 0.3, 0], [0.25, 0, 1], [0.25, 0, 0]])
    mixtures = {130: np.array([0.2, 0.7, 0.1]), 135: np.array([0.1, 0.1, 0.8])}
    token_counts = np.concatenate(
        [1e6 * estimates @ mixture for mixture in mixtures.values()]
    )
    weights = mixture_weights(
        np.repeat(list(mixtures), 4), np.tile(estimates, (2, 1)), token_counts
    )
    assert weights[[130, 134, 135]] == pytest.approx(
        np.array([mixtures[130], *mixtures.values()]), abs=1e-3
    )


def test_varint_round_trip_preserves_values_and_empty_runs():
    values = np.array(
        [(1 << bits) - delta for bits in range(65) for delta in (1, 0)][:-1], np.uint64
    )
    packed = pack_runs(values, offsets := np.array([0, 0, 15, 15, 129, 129]))
    assert [array.tolist() for array in unpack_runs(packed)] == [
        values.tolist(),
        offsets.tolist(),
    ]
    assert len(packed[1].as_py()) == 15


def test_scores_are_zero_without_training_data(spark):
    assert score_documents(documents(spark, [(1, "a b")]), F.lit(True)).collect() == [
        (1, True, 3, 0, 0, 0, 0, 1)
    ]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
