"""Document-level text measures, defined as built-in column expressions with explicit dependencies."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from annalake.llm.columns import WHITE_SPACE, text_or_empty


@dataclass(frozen=True)
class Measure:
    """A per-document value. `compute` takes one column for each dependency in `needs`."""

    name: str
    needs: tuple[Measure, ...]
    compute: Callable[..., Column]


def resolve_dependencies(measures: Iterable[Measure]) -> list[Measure]:
    """Return the measures and their transitive dependencies, deduplicated and in topological order."""
    return list(
        dict.fromkeys(
            dep
            for measure in measures
            for dep in (*resolve_dependencies(measure.needs), measure)
        )
    )


def _split_words(text: Column) -> Column:
    # Normalise whitespace first, since splitting on a single literal character avoids the regex engine.
    for character in WHITE_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _count_characters_outside(character_class: str) -> Callable[[Column], Column]:
    """Return a function that counts characters outside a regex class by removing whole runs of matching ones."""
    return lambda text: F.length(F.regexp_replace(text, f"[{character_class}]+", ""))


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = [
        F.slice(words, shift, n_trigrams).alias(name)
        for shift, name in enumerate(("first", "second", "third"), 1)
    ]
    return F.when(
        n_trigrams > 1,
        F.sort_array(
            F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("place"))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        third, second, first = (
            windows[index][field] == windows[index - 1][field]
            for field in ("third", "second", "first")
        )
        return third & second & first

    def word_positions(index: Column) -> Column:
        return F.array(
            *(
                windows[index - lag]["place"] + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    duplicates = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), equals_previous)
    return F.when(windows.isNull(), 0).otherwise(
        F.size(F.array_distinct(F.flatten(F.transform(duplicates, word_positions))))
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


TEXT = Measure("text", (), text_or_empty)
WORDS = Measure("words", (TEXT,), _split_words)
LINES = Measure("lines", (TEXT,), _non_blank_lines)
TRIGRAMS = Measure("windows", (WORDS,), _sorted_trigrams)

N_WORDS = Measure("n_words", (WORDS,), F.size)
WORD_CHARS = Measure(
    "word_chars", (WORDS,), lambda words: F.length(F.array_join(words, ""))
)
N_SYMBOLS = Measure("n_symbols", (TEXT,), _count_characters_outside("^#*$%&|<>"))
N_CAPITALS = Measure("n_capitals", (TEXT,), _count_characters_outside(r"\P{Lu}"))
N_NON_LETTERS = Measure(
    "n_non_letters", (TEXT,), _count_characters_outside(rf"\p{{L}}{WHITE_SPACE}\p{{M}}")
)
N_LINES = Measure("n_lines", (LINES,), F.size)
N_DUP_LINES = Measure(
    "n_dup_lines",
    (LINES,),
    lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
)
N_REPEAT_WORDS = Measure("n_repeat_words", (TRIGRAMS,), _count_repeated_words)
