"""Tests for the pipeline from documents to packed sequences. The documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from annalake.llm import queries, settings
from annalake.llm.bpe import Vocabulary, decode_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
)

COLUMNS = "lang string, source string, n_chars long"
DOCUMENT_QUERIES = [
    queries.deduplicated_lines,
    queries.byte_pair_round_trip,
    queries.shuffled_shards,
    queries.predicted_languages,
    queries.packed_sequences,
    queries.language_model_scores,
    queries.simhash_duplicates,
    queries.quality_verdicts,
]


def test_stages_transform_documents_and_preserve_schema(
    spark, tmp_path, with_clashing_columns
):
    clean_texts = {
        doc_id: generate_prose(doc_id, 120, doc_id % 2) for doc_id in range(30)
    }
    footer = "\nSubscribe to the Example newsletter"
    cyrillic_text = generate_prose(0, 120).translate(
        dict(zip(map(ord, "bdfgklmnprstvzaeiouäé"), "бдфгклмнпрствзаеиоуяю"))
    )
    texts = {
        doc_id: text + footer * (doc_id < 4) for doc_id, text in clean_texts.items()
    }
    rows = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in texts.items()]
    rows += [
        (40, cyrillic_text, None),
        (41, f"{clean_texts[7]} ", None),
        (None, clean_texts[8], None),
        rows[9],
    ]
    rows += [
        (50 + index, text, None)
        for index, text in enumerate([*EDGE_CASE_TEXTS, clean_texts[0].upper()])
    ]
    docs = with_clashing_columns(
        documents(spark, [(*row, None, len(row[1] or "")) for row in rows], COLUMNS)
    )

    input_dtypes, row_counts = docs.dtypes, []
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs, "unused").write.parquet(str(tmp_path / stage_name))
        docs = spark.read.parquet(str(tmp_path / stage_name))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    assert row_counts == [34, 33, 33, 30]
    expected = clean_texts | {3: texts[3]}
    assert {
        row.doc_id: (row.text, row.n_chars, *set(row[5:])) for row in docs.collect()
    } == {doc_id: (text, len(text), "extra") for doc_id, text in expected.items()}

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    without_end_token_df = pieces_df.withColumn(
        "ids", F.expr("substring(ids, 1, length(ids) - 4)")
    )
    decoded_df = decode_documents(
        without_end_token_df,
        Vocabulary.read(settings.tokenizer_path(settings.RANK_FILE)),
    )
    assert {
        row.doc_id: row.decoded.decode() for row in decoded_df.collect()
    } == expected


def test_run_retains_most_sample_documents_and_removes_duplicates(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir("sf0.001"))
    packed_df = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    encoded_texts = [
        tuple(sorted(pieces))
        for _, pieces in packed_df.groupBy("doc_id")
        .agg(F.collect_list("ids"))
        .collect()
    ]
    assert (
        0.6 * docs.count()
        < len(encoded_texts)
        == len(set(encoded_texts))
        < docs.count()
    )


@pytest.mark.parametrize("query", [*DOCUMENT_QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, as_data_dir, query):
    assert query(spark, as_data_dir(documents(spark, [], COLUMNS))).collect() == []


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_nulls_and_column_name_collisions_do_not_drop_documents(
    spark, as_data_dir, with_clashing_columns, query
):
    docs = with_clashing_columns(
        documents(
            spark, [(*row, None, None, None) for row in make_edge_case_rows()], COLUMNS
        )
    )
    assert {row.doc_id for row in query(spark, as_data_dir(docs)).collect()} == {
        doc_id for doc_id, _ in make_edge_case_rows()
    }
