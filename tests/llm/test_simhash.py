"""Tests for SimHash near-duplicate grouping of synthetic documents against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest
import xxhash

from annalake.llm.groups import with_component_min
from annalake.llm.queries import read_corpus_table, simhash_duplicates
from annalake.llm.simhash import drop_near_duplicates, fingerprints, find_hamming_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    label_connected_components,
    split_words,
)


def fingerprint(text: str | None, size: int = 3) -> int:
    words = split_words(lower_ascii(text or ""))
    shingles = [
        " ".join(words[start : start + size])
        for start in range(max(bool(words), len(words) - size + 1))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_implementation(size):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "a A a a a a b",
        generate_prose(0, 300),
        "",
    ]
    actual = fingerprints(pa.array(["skipped", *texts])[1:], size).to_pylist()
    assert [value % 2**64 for value in actual] == [
        fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [0, 2, 3, 4])
def test_hamming_edges_yield_same_connected_components_as_brute_force(
    spark, max_distance
):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        bits = rng.sample(
            rng.choice([range(64), range(32), range(32, 64)]), rng.randint(1, 5)
        )
        values.append(
            rng.choice([values[2], rng.choice(values)]) ^ sum(1 << bit for bit in bits)
        )
    values = sorted({value - 2**63 for value in values})

    nodes = spark.createDataFrame(zip(values, values), "node long, smallest long")
    actual = with_component_min(
        nodes, find_hamming_edges(nodes.select("node"), max_distance, page_size=8)
    )
    expected = label_connected_components(
        values, lambda i, j: hamming_distance(values[i], values[j]) <= max_distance
    )
    assert sorted(map(tuple, actual.collect())) == list(zip(values, expected))


def test_query_groups_match_brute_force_on_sample_and_edge_cases(
    spark, sample_dir, as_data_dir
):
    rows = [
        *read_corpus_table(spark, sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect(),
        *make_edge_case_rows(),
    ]
    ids = [doc_id for doc_id, _ in rows]
    values = [fingerprint(text) for _, text in rows]
    groups = label_connected_components(
        ids, lambda i, j: hamming_distance(values[i], values[j]) <= 2
    )
    actual = simhash_duplicates(spark, as_data_dir(documents(spark, rows))).collect()
    assert sort_rows(actual) == sort_rows(
        zip(ids, (f"{value:016x}" for value in values), groups)
    )


@pytest.mark.parametrize("options", [{}, {"filter_bytes": 8}])
def test_dedup_keeps_one_row_per_group_even_with_saturated_bloom_filter(spark, options):
    text = generate_prose(7, 3000)
    other_text = generate_prose(8, 50)
    variants = (f"{text} {generate_prose(seed, 6)}" for seed in range(50))
    near_duplicate = next(
        variant
        for variant in variants
        if 0 < hamming_distance(fingerprint(text), fingerprint(variant)) <= 2
    )
    expected = [
        (3, near_duplicate),
        (3, other_text),
        (None, "alone without an id"),
        (20, ""),
    ]
    rows = [
        *expected,
        (3, near_duplicate),
        (None, text),
        *((doc_id, f" {text}\n") for doc_id in range(4, 9)),
        (21, None),
    ]
    rows += [(doc_id, other_text) for doc_id in range(100, 300)]
    actual = drop_near_duplicates(documents(spark, rows), **options)
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_dedup_shuffles_only_candidate_duplicates_and_only_once(spark, plan_of):
    original_threshold = spark.conf.get(
        conf_key := "spark.sql.autoBroadcastJoinThreshold"
    )
    spark.conf.set(conf_key, "-1")
    try:
        plan = plan_of(drop_near_duplicates(documents(spark, [(1, "text")])))
    finally:
        spark.conf.set(conf_key, original_threshold)
    passthrough_plan, candidate_plan, *_ = plan.split("Scan")
    assert (passthrough_plan.count("Exchange"), candidate_plan.count("Exchange")) == (
        0,
        1,
    )
    assert "ArrowEvalPython" in candidate_plan.partition("Exchange")[2]
