"""Tests for line-level deduplication, using synthetic texts."""

from collections import defaultdict

import numpy as np
import pytest

from annalake.llm.arrays import hashes_of
from annalake.llm.bloom import (
    DuplicateBloomFilter,
    might_contain_id,
    build_duplicate_filter,
)
from annalake.llm.line_dedup import drop_duplicate_lines
from annalake.llm.queries import (
    DEDUPLICATED_LINES_SQL,
    deduplicated_lines,
    read_corpus_table,
)
from tests.compare import assert_same
from tests.llm.corpus import (
    WHITE_SPACE,
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
)

FOOTER = "All rights reserved by the Example Company"
ROWS = [
    *((doc_id, f"{generate_prose(doc_id, 30)}\n{FOOTER}") for doc_id in range(40)),
    (50, f" \t{FOOTER.upper()}\r\n\n{FOOTER}\n"),
    (51, FOOTER),
    (99, f"{FOOTER}\nthe keeper keeps both\n{FOOTER}"),
    (None, f"nameless\n{FOOTER}"),
    *((doc_id, "é" * 19 + "\n" + "😀" * 20) for doc_id in (60, 61, 62)),
    *((doc_id, "Élan is not folded beyond A to Z") for doc_id in (63, 64)),
    (65, "élan is not folded beyond A to Z"),
    *(
        (doc_id, "only two ids hold this long line\n" * 3)
        for doc_id in (70, 70, 70, 71)
    ),
    *make_edge_case_rows(),
]


def brute_force_line_dedup(rows, keep=max):
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_id_by_line = {
        line: keep(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("options", "keep"), [({}, max), ({"keep": "smallest", "filter_bytes": 8}, min)]
)
def test_line_dedup_matches_brute_force_even_with_saturated_bloom_filter(
    spark, options, keep
):
    actual = drop_duplicate_lines(documents(spark, ROWS), **options).collect()
    assert sort_rows(actual) == sort_rows(brute_force_line_dedup(ROWS, keep))


def test_corpus_without_duplicates_is_unchanged(spark):
    rows = [(1, generate_prose(1, 30)), (2, "short\nshort"), (None, None)]
    actual = drop_duplicate_lines(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(brute_force_line_dedup(rows))


def test_query_matches_reference_sql(spark, sample_dir, as_data_dir, sql_over):
    docs = (
        read_corpus_table(spark, sample_dir("sf0.01"))
        .select("doc_id", "text")
        .union(documents(spark, ROWS))
    )
    assert_same(
        deduplicated_lines(spark, as_data_dir(docs)),
        sql_over(docs, DEDUPLICATED_LINES_SQL),
    )


def test_bloom_filter_is_compact_and_flags_all_duplicates_with_few_false_positives(
    spark,
):
    texts = spark.range(41_000).selectExpr("string(id % 40000) AS text")
    bloom_filter = DuplicateBloomFilter.build(texts, hashes_of, max_bytes=1 << 20)
    is_candidate = bloom_filter.may_repeat(hashes_of(texts.toArrow()["text"][:40_000]))
    assert is_candidate[:1000].all() and is_candidate[1000:].mean() < 0.02
    assert bloom_filter.words.nbytes <= 8192


def test_id_bloom_filter_matches_all_ids_and_null_with_few_false_positives(spark):
    ids = spark.range(20_000).selectExpr("nullif(id, 0) AS doc_id")
    predicate = might_contain_id(ids.where("doc_id < 500 OR doc_id IS NULL"), 1 << 20)
    matched_ids = {row.doc_id for row in ids.where(predicate).collect()}
    assert matched_ids >= {None, *range(1, 500)} and len(matched_ids) < 900


def test_bloom_filter_detects_duplicates_within_and_across_batches():
    hashes = np.random.default_rng(0).integers(1 << 64, size=300, dtype=np.uint64)
    filter_words = build_duplicate_filter(
        [hashes[:200], hashes[100:], hashes[:0], hashes[[0, 0]]], 1024
    )
    is_candidate = DuplicateBloomFilter(filter_words, np.array([0, 1024])).may_repeat(
        hashes
    )
    assert np.flatnonzero(is_candidate).tolist() == [0, *range(100, 200)]
