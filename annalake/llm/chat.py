"""Render conversations as training text, with round-trip validation that it parses back into the same turns.

Each turn is first rendered unescaped, parsed and compared with its source. On a mismatch, it is retried with
increasingly strict escaping until it matches. The assembled conversation is then validated the same way.
Only built-in column expressions are used.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalake.functions.binding import let
from annalake.llm.columns import text_or_empty
from annalake.operators.columns import with_columns_once

# What each level escapes: nothing; complete control strings; every ampersand and first character of a control string.
_AS_IT_IS, _CONTROL_STRINGS, _EVERYTHING = _ESCAPE_LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: `begin`, followed by each turn's text between its role's opening and closing markers.

    Roles not in `roles` use the `named` markers: the role name goes between the first two, the text between the
    last two. Escaping substitutes numeric HTML entities, as in `&#60;/s>`, so the text contains no control strings.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        if not all(
            marker and marker[0] not in "&#;0123456789"
            for marker in self.control_strings
        ):
            raise ValueError(
                "A control string cannot be empty or begin with a character that entities are made of."
            )

    @property
    def control_strings(self) -> list[str]:
        return [
            self.begin,
            *self.named,
            *(marker for markers in self.roles.values() for marker in markers),
        ]

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render a turn at the given escape level as a struct of `opening`, `body` and `closing`."""
        cases = [
            (role == name, opening, closing)
            for name, (opening, closing) in self.roles.items()
        ]
        named_opening = F.concat(
            F.lit(self.named[0]), self._escape(role, level), F.lit(self.named[1])
        )
        return F.struct(
            F.coalesce(
                *(F.when(cond, marker) for cond, marker, _ in cases), named_opening
            ).alias("opening"),
            self._escape(text, level).alias("body"),
            F.coalesce(
                *(F.when(cond, marker) for cond, _, marker in cases),
                F.lit(self.named[2]),
            ).alias("closing"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse turns into structs of `role` and `text`. Malformed turns are null; the array is null without `begin`."""
        openings = [self.named[0], *(opening for opening, _ in self.roles.values())]

        def parse_turns(segments: Column) -> Column:
            turn_segments = F.slice(segments, 2, F.size(segments))
            return F.when(
                F.get(segments, 0) == self.begin,
                F.transform(turn_segments, self._parse_turn),
            )

        return let(
            F.regexp_extract_all(
                formatted, F.lit(f"(?s).{_until_marker_pattern(openings)}"), 0
            ),
            parse_turns,
        )

    def unescape(self, text: Column) -> Column:
        for character in [*self._first_characters, "&"]:
            text = F.replace(text, F.lit(_to_html_entity(character)), F.lit(character))
        return text

    def _parse_turn(self, segment: Column) -> Column:
        def build_turn(lexed: Column) -> Column:
            def match_markers(expected: tuple[str, ...], role: Column) -> Column:
                text = self.unescape(lexed["after"][len(expected) - 2])
                is_match = (lexed["marks"] == F.lit(list(expected))) & (
                    F.get(lexed["after"], len(expected) - 1) == ""
                )
                return F.when(
                    is_match, F.struct(role.alias("role"), text.alias("text"))
                )

            role_matches = (
                match_markers(expected, F.lit(role))
                for role, expected in self.roles.items()
            )
            return F.coalesce(
                *role_matches,
                match_markers(self.named, self.unescape(lexed["after"][0])),
            )

        pattern = F.lit(
            f"(?s)({_any_marker_pattern(self.control_strings)})({_until_marker_pattern(self.control_strings)})"
        )
        markers, trailing_texts = (
            F.regexp_extract_all(segment, pattern, group) for group in (1, 2)
        )
        return let(
            F.struct(markers.alias("marks"), trailing_texts.alias("after")), build_turn
        )

    def _escape(self, text: Column, level: int) -> Column:
        if level == _CONTROL_STRINGS:
            for character in self._first_characters:
                pattern = f"(?={_any_marker_pattern(self.control_strings)}){re.escape(character)}"
                text = F.regexp_replace(text, pattern, _to_html_entity(character))
        elif level == _EVERYTHING:
            for character in ["&", *self._first_characters]:
                text = F.replace(
                    text, F.lit(character), F.lit(_to_html_entity(character))
                )
        return text

    @property
    def _first_characters(self) -> list[str]:
        return sorted({marker[0] for marker in self.control_strings})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per conversation with its `formatted` text.

    `loss_spans` locates the text of each `trained_role` turn using zero-based offsets: `start` and `length` in
    code points, `byte_start` and `byte_length` in UTF-8 bytes. `n_escaped` counts the turns that needed escaping.
    The job fails if a conversation does not round-trip, which only happens with an ambiguous template.

    Turns are ordered by `turn` (nulls last), then by role and text, and are not deduplicated. A null role or text
    is treated as an empty string. Rows with a null `conv_id` are grouped only with identical rows. Text is escaped
    before the single shuffle, but each conversation becomes one string and must fit in a task's memory.
    """
    role, text = F.col("role"), F.col("text")
    source_df = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    rendered_df = with_columns_once(
        source_df, parts=_render_with_round_trip_check(template, role, text)
    ).select(
        "conv_id",
        F.when(F.isnull("conv_id"), F.xxhash64("turn", role, text)).alias("stray"),
        "turn",
        "role",
        "parts.*",
        (F.col("parts.body") != text).alias("escaped"),
        _hash_turn(role, text).alias("digest"),
        # The text is a sort tiebreaker. Keep it only if it differs from the body, to avoid shuffling it twice.
        F.nullif(text, F.col("parts.body")).alias("original"),
    )
    sort_keys = F.col("turn").asc_nulls_last(), "role", F.coalesce("original", "body")
    preceding = (
        Window.partitionBy("conv_id", "stray")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rendered_turn = F.concat("opening", "body", "closing")

    def span_fields(len_func: Callable[[Column], Column], prefix: str) -> list[Column]:
        offset = F.coalesce(
            F.sum(len_func(rendered_turn)).over(preceding), F.lit(0)
        ) + len_func(F.lit(template.begin))
        start = offset + len_func(F.col("opening"))
        length = len_func(F.col("body"))
        return [
            start.cast("int").alias(f"{prefix}start"),
            length.alias(f"{prefix}length"),
        ]

    spans_df = rendered_df.withColumn(
        "span",
        F.struct(*span_fields(F.length, ""), *span_fields(F.octet_length, "byte_")),
    )
    conversations = spans_df.groupBy("conv_id", "stray").agg(
        F.sort_array(
            F.collect_list(
                F.struct("span", "role", "digest", rendered_turn.alias("whole"))
            )
        ).alias("turns"),
        F.count_if("escaped").alias("n_escaped"),
    )

    def check_round_trip(formatted: Column) -> Column:
        parsed_digests = F.transform(
            template.parse(formatted),
            lambda turn: _hash_turn(turn["role"], turn["text"]),
        )
        return F.when(parsed_digests == F.col("turns.digest"), formatted).otherwise(
            _raise_ambiguous_template()
        )

    return conversations.select(
        "conv_id",
        let(
            F.concat(F.lit(template.begin), F.array_join("turns.whole", "")),
            check_round_trip,
        ).alias("formatted"),
        F.filter("turns", lambda turn: turn["role"] == trained_role)["span"].alias(
            "loss_spans"
        ),
        "n_escaped",
    )


def parse_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add `turns`, parsed from `formatted`, and `loss_text`, the unescaped and concatenated text of `loss_spans`."""

    def extract_loss_text(data: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            return template.unescape(
                F.substring(data, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                )
            )

        return F.array_join(F.transform("loss_spans", extract_span_text), "")

    formatted = F.col("formatted")
    return conversations.withColumns(
        {
            "turns": template.parse(formatted),
            "loss_text": let(formatted.cast("binary"), extract_loss_text),
        }
    )


def _render_with_round_trip_check(
    template: ChatTemplate, role: Column, text: Column
) -> Column:
    def keep_if_round_trips(parts: Column) -> Column:
        single_turn = F.concat(
            F.lit(template.begin), parts["opening"], parts["body"], parts["closing"]
        )
        return F.when(
            template.parse(single_turn)
            == F.array(F.struct(role.alias("role"), text.alias("text"))),
            parts,
        )

    attempts = (
        let(template.render(role, text, level), keep_if_round_trips)
        for level in _ESCAPE_LEVELS
    )
    return F.coalesce(*attempts, _raise_ambiguous_template())


def _hash_turn(role: Column, text: Column) -> Column:
    return F.xxhash64(role, text)


def _raise_ambiguous_template() -> Column:
    return F.raise_error(
        "The chat template is ambiguous: a conversation does not parse back into its turns."
    )


def _any_marker_pattern(markers: list[str]) -> str:
    return "|".join(
        re.escape(marker)
        for marker in sorted(set(markers), key=lambda marker: (-len(marker), marker))
    )


def _until_marker_pattern(markers: list[str]) -> str:
    """Build a non-backtracking regex for the text up to the next marker, looking ahead only where one can start."""
    first_characters = "".join(sorted({re.escape(marker[0]) for marker in markers}))
    return f"(?:[^{first_characters}]++|(?!{_any_marker_pattern(markers)}).)*+"


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"
