"""Small corpora for tests. All texts are synthetic, and some are deliberate edge cases."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

WHITE_SPACE = " \t\n\x0b\x0c\r"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    " \tThree\x0bwords\x0chere\r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ",
    "no break em line\u0085next\x1cfile 　wide",
    "日本語のテキストです。😀👩‍👩‍👧 é",
    "it's they'RE we'll 'd 12345 3.14 a_b <|endoftext|> \x00 nul",
    "trailing   \n \n  ",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str) -> str:
    return text.translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def generate_prose(seed: int, n_words: int, language: int = 0) -> str:
    """Generate sentences in a synthetic language with its own syllables and Zipf-like word frequencies."""
    rng = random.Random(seed)
    language_rng = random.Random(f"language {language}")
    syllables = [
        language_rng.choice("bdfgklmnprstvz") + language_rng.choice("aeiouäé")
        for _ in range(24)
    ]
    vocabulary = [
        "".join(language_rng.choices(syllables, k=language_rng.randint(1, 4)))
        for _ in range(400)
    ]
    words = rng.choices(vocabulary, [1 / rank for rank in range(3, 403)], k=n_words)
    return "".join(
        word + rng.choice([*" " * 16, ", ", ".\n"]) for word in words
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns in the `extra_schema` DDL string."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Build rows covering the edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    duplicate_row = (first_id - 1, generate_prose(1, 60))
    extra_rows = [
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_prose(2, 60)),
        (None, generate_prose(3, 60)),
        (None, None),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(4, 70_000)], first_id),
        *extra_rows,
    ]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def label_connected_components(node_ids: list, has_edge) -> list:
    """Label each node with the smallest non-null id in its connected component. `has_edge(i, j)` takes indices."""
    components = [{node} for node in range(len(node_ids))]
    for i in range(len(node_ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return [
        min(
            (node_ids[node] for node in component if node_ids[node] is not None),
            default=None,
        )
        for component in components
    ]
