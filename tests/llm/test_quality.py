"""Tests for the quality rule cascade. The texts are synthetic, and most are deliberately low quality."""

import random
from collections import Counter

from pyspark.sql import functions as F

from annalake.llm.quality import (
    RULES,
    TOO_SHORT,
    RuleProfile,
    Rule,
    evaluate_quality,
    profile_rules,
    run_cascade,
)
from annalake.llm.queries import (
    QUALITY_VERDICTS_SQL,
    quality_verdicts,
    read_corpus_table,
)
from annalake.llm.text_measures import (
    N_DUP_LINES,
    N_REPEAT_WORDS,
    N_SYMBOLS,
    N_WORDS,
    TEXT,
    WORD_CHARS,
    Measure,
)
from tests.compare import assert_same
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    split_words,
)

CLEAN_TEXT = generate_prose(0, 200)
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(0, 49),
    "repeated_words": " ".join(split_words(CLEAN_TEXT) * 2),
    "repeated_lines": " ".join(split_words(CLEAN_TEXT)) + "\nagain" * 5,
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "word_length": " ".join(word * 4 for word in split_words(CLEAN_TEXT)),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
}


def measured(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aab|A   \n\n\r", k=size)) for size in range(120)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *random_texts,
                "a a a",
                "a a a a",
                "a b c a b c x",
                *LOW_QUALITY_TEXTS.values(),
            ]
        ),
    ]
    measures = (N_WORDS, WORD_CHARS, N_SYMBOLS, N_DUP_LINES, N_REPEAT_WORDS)
    actual = run_cascade(documents(spark, rows), [], measures).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (*row, *measured(row[1])) for row in rows
    )


def test_each_rule_rejects_its_target_defect_regardless_of_rule_order(spark):
    texts = {**LOW_QUALITY_TEXTS, None: CLEAN_TEXT}
    docs = documents(
        spark, [(0, text, defect) for defect, text in texts.items()], "fault string"
    )
    for result in (evaluate_quality(docs), run_cascade(docs, RULES[::-1])):
        assert {row.fault: (row.rejected_by, row.kept) for row in result.collect()} == {
            defect: (defect, defect is None) for defect in texts
        }


def test_cascade_short_circuits_after_rejection(spark):
    raising_measure = Measure(
        "trap",
        (TEXT,),
        lambda text: F.when(text == "short", F.raise_error("measured")).otherwise(0),
    )
    rules = [TOO_SHORT, Rule("trapped", (raising_measure,), lambda value: value > 0)]
    result = run_cascade(documents(spark, [(1, "short"), (2, CLEAN_TEXT)]), rules)
    assert [row.doc_id for row in result.where("kept").collect()] == [2]


def test_rules_are_ordered_by_new_rejections_per_marginal_cost():
    cheap, expensive, shared = (
        Measure(name, (), F.lit) for name in ("cheap", "dear", "shared")
    )
    rejections = {
        Rule("dear", (expensive,), F.lit): range(100),
        Rule("covered", (cheap,), F.lit): range(20),
        Rule("best", (shared,), F.lit): range(90),
        Rule("free", (shared,), F.lit): [],
    }
    profile = RuleProfile(
        {cheap: 1, shared: 2, expensive: 10},
        {rule: frozenset(docs) for rule, docs in rejections.items()},
    )
    assert [rule.name for rule in profile.cascade()] == [
        "best",
        "free",
        "dear",
        "covered",
    ]
    assert profile.cascade(paid_for=[expensive])[0].name == "dear"


def test_profiling_uses_bounded_sample_and_detects_slow_measures(spark):
    slow = Measure(
        "slow", (TEXT,), lambda text: F.length(F.sha2(F.repeat(text, 2000), 512))
    )
    quick = Measure("quick", (TEXT,), F.octet_length)
    rules = [
        Rule(measure.name, (measure,), lambda value: value > 0)
        for measure in (slow, quick)
    ]
    profile = profile_rules(
        documents(spark, [(0, CLEAN_TEXT)] * 2000), rules, sample_size=40
    )
    assert [rule.name for rule in profile.cascade()] == ["quick", "slow"]
    assert (
        profile.costs[slow] > 5 * profile.costs[quick]
        and 15 < len(profile.rejections[rules[0]]) < 80
    )


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, sample_dir, as_data_dir, sql_over, plan_of
):
    sample = read_corpus_table(spark, sample_dir("sf0.01")).select("doc_id", "text")
    docs = sample.union(
        documents(
            spark, [*make_edge_case_rows(), *enumerate(LOW_QUALITY_TEXTS.values())]
        )
    )
    result = quality_verdicts(spark, as_data_dir(docs))
    assert_same(result, sql_over(docs, QUALITY_VERDICTS_SQL))
    assert not any(node in plan_of(result) for node in ("Exchange", "Python", "Arrow"))


def test_quality_results_match_sample_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rows = (
        evaluate_quality(docs.join(labels, "doc_id"), report=[N_WORDS])
        .where("n_words >= 50")
        .collect()
    )
    assert sum(row.kept != bool(row.quality) for row in rows) <= 0.01 * len(rows)
