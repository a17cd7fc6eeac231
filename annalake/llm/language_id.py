"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. Each bit of the code splits the languages in two, and has its own linear
classifier over hashed byte n-grams: naive Bayes, calibrated by logistic regression so that its margin is a
log-odds. The predicted language is the one whose codeword minimises the loss against these margins, with
each bit weighted by its reliability for that language (Escalera, Pujol and Radeva, 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.errors import DataError
from annalake.llm.arrays import (
    map_slices,
    configure_text_processing,
    raw_bytes,
    slice_by_bytes,
)
from annalake.llm.columns import text_or_empty, with_struct_fields
from annalake.storage.scratch import stage

UNDETERMINED = "und"
# Together with the number of features, this caps the model broadcast to the executors at 42 MB.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
# Fraction of a language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# Pseudo-count of zero-weight n-grams added when averaging margins, which lowers confidence for very short texts.
_NEUTRAL_NGRAMS = 30
_LETTER = r"\p{L}"
_SPACE = ord(" ")
_NON_LETTERS_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """The language codebook and its trained per-bit classifiers."""

    languages: Sequence[str]
    # One row of -1 and 1 values per language.
    codewords: np.ndarray
    # One column of n-gram weights per bit.
    weights: np.ndarray
    # Weight of each bit in each language's loss. Each row sums to 1.
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities; the nearest codeword scores highest."""
        is_positive = self.codewords > 0
        losses = np.logaddexp(0, -margins) @ (self.reliability * is_positive).T
        losses += np.logaddexp(0, margins) @ (self.reliability * ~is_positive).T
        # Losses differ only where codewords do, so dividing by the mean normalised Hamming distance gives log-odds.
        n_languages = len(self.languages)
        n_positive = is_positive.sum(0)
        mean_distance = (
            (2 * n_positive * (n_languages - n_positive)).mean()
            / (n_languages * (n_languages - 1))
            if n_languages > 1
            else 1
        )
        odds = np.exp((losses.min(1, keepdims=True) - losses) / mean_distance)
        return odds / odds.sum(1, keepdims=True)

    def predict(self, texts: pa.Array, min_prob_gap: float) -> pa.StructArray:
        """Predict each text's language and return the fields that `identify_languages` adds."""
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        # The two extra columns are 'undetermined' and a placeholder runner-up for single-language models.
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            probs[:, 1:-1] = (
                self.decode(_compute_margins(texts, self.weights)) * has_letter[:, None]
            )
        second_prob, top_prob = np.sort(probs, 1)[:, -2:].T
        is_ambiguous = (top_prob > 0) & (top_prob - second_prob < min_prob_gap)
        fields = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(1)
            ),
            "score": top_prob,
            "ambiguous": is_ambiguous,
            "accepted": has_letter & ~is_ambiguous,
        }
        return pa.record_batch(fields).to_struct_array()


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.2
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and the `ambiguous` and `accepted` flags, using only the full text.

    A text is ambiguous if its top two probabilities differ by less than `min_prob_gap`, as with an even mix of
    languages or an unknown script; ties are broken by language name. It is accepted if it contains a letter and
    is not ambiguous. Null texts and texts without letters get 'und' with score 0, as does every text if the model
    has no languages. Rows are processed independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_schema = (
        "lang_pred string, score double, ambiguous boolean, accepted boolean"
    )
    predictions = map_slices(
        docs.sparkSession,
        text_or_empty(),
        lambda batch: broadcast_model.value.predict(batch, min_prob_gap),
        result_schema,
    )
    return with_struct_fields(docs, predictions)


def train_language_model(
    docs: DataFrame, texts_per_language: int = 2000
) -> LanguageModel:
    """Train a model on `text` and `lang`, sampling about `texts_per_language` distinct texts per language.

    Sampling is based on a hash of the text. Rows with a null language or no letters are excluded.
    """
    configure_text_processing(docs.sparkSession)
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    languages, sample = _sample_by_language(
        labelled.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER)),
        texts_per_language,
    )
    codebook = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codebook,
            np.zeros((_FEATURES, 1), np.float32),
            np.ones(codebook.shape),
        )

    counts = _count_ngrams(sample, len(languages))
    ngram_probs = (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(0), 1
    ) + _SMOOTHING / _FEATURES
    positive_priors, negative_priors = (
        (mask / mask.sum(0)).astype(np.float32) for mask in (codebook > 0, codebook < 0)
    )
    log_odds = np.log(ngram_probs @ positive_priors) - np.log(
        ngram_probs @ negative_priors
    )
    is_seen = counts.any(1, keepdims=True)

    # The bias applies only to n-grams seen in training, so an unknown script has margins near zero.
    labels, raw_margins = _sample_margins(sample, np.hstack([log_odds, is_seen]))
    inputs_by_bit = [raw_margins[:, [bit, -1]] for bit in range(codebook.shape[1])]
    coefs = np.array(
        [
            _fit_logistic_regression(inputs, codebook[labels, bit] > 0, labels)
            for bit, inputs in enumerate(inputs_by_bit)
        ]
    )
    is_correct = (
        np.column_stack([inputs @ coef for inputs, coef in zip(inputs_by_bit, coefs)])
        * codebook[labels]
        > 0
    )
    correct_counts = np.ones(codebook.shape)
    np.add.at(correct_counts, labels, is_correct)
    weights = (log_odds * coefs[:, 0] + is_seen * coefs[:, 1]).astype(np.float32)
    return LanguageModel(
        languages,
        codebook,
        weights,
        correct_counts / correct_counts.sum(1, keepdims=True),
    )


def codewords(n_languages: int) -> np.ndarray:
    """Build a -1/1 codeword per language: an exhaustive code for up to seven, else the best of 200 random codes."""
    if n_languages <= 7:
        splits = np.arange(1, max(2, 1 << max(0, n_languages - 1)))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    codebooks = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        codebooks,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    ).astype(np.int64)


def _sample_by_language(labelled: DataFrame, size: int) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of `text`, with the language index as `label`."""
    distinct_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text", 0.02)
    )
    counts_by_lang = dict(
        distinct_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise DataError(f"The labels name more than {MAX_LANGUAGES} languages.")
    label = (
        F.array_position(
            F.lit(list(counts_by_lang)).cast("array<string>"), F.col("lang")
        )
        - 1
    ).cast("int")
    n_texts = F.get(F.lit(list(counts_by_lang.values())).cast("array<long>"), label)
    sample = labelled.where(
        F.pmod(F.xxhash64("text"), F.greatest(n_texts, F.lit(1))) < size
    )
    return list(counts_by_lang), stage(
        sample.select(label.alias("label"), "text").distinct()
    )


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    """Count the occurrences of each hashed n-gram feature, with one column per language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                texts, feature_counts = batch["text"].filter(
                    pc.equal(batch["label"], label)
                ), np.zeros(_FEATURES, np.int64)
                for text_slice in slice_by_bytes(texts, 1 << 20):
                    features = [
                        features for _, features in _extract_features(texts[text_slice])
                    ]
                    feature_counts += np.bincount(
                        np.concatenate([np.zeros(0, np.uint32), *features]),
                        minlength=_FEATURES,
                    )
                seen_features = np.flatnonzero(feature_counts)
                yield pa.record_batch(
                    {
                        "cell": seen_features * n_languages + label.as_py(),
                        "count": feature_counts[seen_features],
                    }
                )

    sparse_counts = (
        sample.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(_FEATURES * n_languages, np.float32)
    counts[sparse_counts.column(0).to_numpy()] = sparse_counts.column(1).to_numpy()
    return counts.reshape(_FEATURES, n_languages)


def _sample_margins(
    sample: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the label and margins of each sampled text, sorted by value for a deterministic order."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(
        weights.astype(np.float32)
    )

    def compute_batch_margins(texts: pa.Array) -> pa.Array:
        margins = _compute_margins(texts, broadcast_weights.value).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * margins.shape[1], margins.ravel()
        )

    margins_col = map_slices(
        sample.sparkSession, F.col("text"), compute_batch_margins, "array<float>"
    )
    collected = sample.select("label", margins_col.alias("margins")).toArrow()
    labels, margins = (
        collected["label"].to_numpy(),
        pc.list_flatten(collected["margins"]).to_numpy(),
    )
    margins = margins.reshape(-1, weights.shape[1])
    order = np.lexsort([*margins.T, labels])
    return labels[order], margins[order]


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, weighting all languages equally. An L2 penalty keeps the coefficients finite."""
    sample_weight = 1 / np.bincount(labels)[labels]
    l2_penalty = 0.1 / max(len(labels), 1)
    coefs = np.zeros(inputs.shape[1])
    for _ in range(25):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        gradient = inputs.T @ (sample_weight * (probs - targets)) + l2_penalty * coefs
        hessian = (
            inputs.T * (sample_weight * probs * (1 - probs))
        ) @ inputs + l2_penalty * np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(texts), weights.shape[1]))
    counts = np.full((len(texts), 1), _NEUTRAL_NGRAMS)
    for row, features in _extract_features(texts):
        sums[row] += np.ones(len(features), np.float32) @ weights.take(features, axis=0)
        counts[row] += len(features)
    return sums / counts


def _extract_features(
    texts: pa.Array, chunk_bytes: int = 1 << 15
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's row index and the hashed n-grams of its lowercased words, in chunks of `chunk_bytes`."""
    space = pa.scalar(" ", texts.type)
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    )
    data = _NON_LETTERS_TO_SPACES.take(data)
    is_repeated_space = np.append(False, (data[1:] == _SPACE) & (data[:-1] == _SPACE))
    is_repeated_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    data = np.append(data[~is_repeated_space], np.zeros(3, np.uint8))
    # Read a four-byte sliding window at each offset; an n-gram is its first n bytes.
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
    hashes_by_order = [
        _hash_ngrams(windows & np.uint32((1 << 8 * order) - 1))
        for order in _NGRAM_ORDERS
    ]
    for row, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        for start in range(text_start, text_end, chunk_bytes):
            stops = (
                max(start, min(start + chunk_bytes, text_end + 1 - order))
                for order in _NGRAM_ORDERS
            )
            yield row, np.concatenate(
                [features[start:stop] for features, stop in zip(hashes_by_order, stops)]
            )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams in place with Fibonacci (golden-ratio multiplicative) hashing."""
    ngrams *= np.uint32(0x9E3779B1)
    ngrams >>= np.uint32(32 - _FEATURE_BITS)
    return ngrams
