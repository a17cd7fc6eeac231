"""Tests for language identification, using synthetic languages and texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from annalake.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from annalake.llm.queries import predicted_languages, read_corpus_table
from tests.compare import assert_same
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_prose


def labelled(spark, num_languages: int, num_texts: int = 25):
    rows = [
        (seed, generate_prose(seed, 20 + 8 * seed, lang_id), f"l{lang_id:02}")
        for lang_id in range(num_languages)
        for seed in range(num_texts)
    ]
    return documents(
        spark,
        [*rows, (0, None, "l00"), (0, "12 34", "digits"), (0, "unlabelled", None)],
        "lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(labelled(spark, 4))


@pytest.mark.parametrize("languages", [2, 3, 7, 8, 40, 256])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codebook = codewords(languages)
    distances = (codebook.shape[1] - codebook @ codebook.T)[
        np.triu_indices(languages, 1)
    ] / 2
    assert distances.min() >= codebook.shape[1] / 4
    assert (abs(codebook.sum(0)) < languages).all()


def test_decode_corrects_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(5)
    uniform_model = LanguageModel(
        "abcde", codebook, np.zeros(0), np.full(codebook.shape, 1 / 15)
    )
    margins = 3.0 * codebook
    margins[:, :3] *= -1
    assert uniform_model.decode(margins).argmax(1).tolist() == [0, 1, 2, 3, 4]

    mixed_margins = (
        np.where(np.cumsum(codebook[0] != codebook[1]) <= 5, codebook[1], codebook[0])[
            None
        ]
        * 3.0
    )
    weights = np.tile(np.where(mixed_margins[0] * codebook[0] > 0, 1.0, 0.1), (5, 1))
    weighted_model = LanguageModel(
        "abcde", codebook, np.zeros(0), weights / weights.sum(1, keepdims=True)
    )
    assert (
        uniform_model.decode(mixed_margins).argmax(),
        weighted_model.decode(mixed_margins).argmax(),
    ) == (1, 0)


@pytest.mark.parametrize("languages", [2, 20])
def test_model_trained_on_small_sample_classifies_unseen_texts(spark, languages):
    model = train_language_model(labelled(spark, languages), texts_per_language=15)
    texts = [
        (f"l{lang_id:02}", generate_prose(seed, 25, lang_id))
        for lang_id in range(languages)
        for seed in range(100, 110)
    ]
    predictions = model.predict(pa.array([text for _, text in texts]), 0.2).to_pylist()
    assert [row["lang_pred"] for row in predictions] == [lang for lang, _ in texts]
    assert all(row["accepted"] for row in predictions)


def test_predict_uses_full_text_and_flags_mixed_languages_and_unknown_scripts_as_ambiguous(
    model,
):
    mixed_texts = [
        f"{generate_prose(50, size, 0)} {generate_prose(51, 2000 - size, 1)}"
        for size in range(0, 2001, 10)
    ]
    texts = [
        f"{generate_prose(1, 8000, 0)} {generate_prose(2, 30_000, 2)}",
        "только неизвестные буквы",
        *mixed_texts,
    ]
    long_text_pred, unknown_script_pred, *mixed_preds = model.predict(
        pa.array(texts), 0.2
    ).to_pylist()
    assert long_text_pred["lang_pred"] == "l02" and unknown_script_pred["ambiguous"]
    ambiguous_indices = [i for i, row in enumerate(mixed_preds) if row["ambiguous"]]
    assert (
        ambiguous_indices
        and 70 < min(ambiguous_indices) <= max(ambiguous_indices) < 130
    )


def test_edge_case_texts_are_assigned_a_language_iff_they_contain_a_letter(
    spark, model
):
    rows = [*make_edge_case_rows(), (1, "123 ?! 😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert (
            0 < row.score <= 1
            if has_letter
            else (row.score, row.accepted) == (0, False)
        )


@pytest.mark.parametrize(
    ("languages", "prediction"), [(0, ("und", 0.0)), (1, ("l00", 1.0))]
)
def test_model_with_fewer_than_two_languages_accepts_text_with_letters(
    spark, languages, prediction
):
    model = train_language_model(labelled(spark, languages))
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, "word", *prediction, False, True)
    ]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, as_data_dir
):
    docs = read_corpus_table(spark, sample_dir("sf0.01"))
    predictions = predicted_languages(spark, sample_dir("sf0.01"))
    rows = predictions.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97

    relabelled_docs = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'forged', lang)")
    )
    assert_same(predicted_languages(spark, as_data_dir(relabelled_docs)), predictions)
