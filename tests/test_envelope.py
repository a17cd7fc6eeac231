"""Tests for parsing landing file lines into bronze rows. The lines are synthetic, many deliberately malformed."""

import json
from contextlib import suppress
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annalake.operators.json_fields import as_skeletons, with_fields
from annalake.sources.envelope import parse_lines
from annalake.sources.events import extract_event_columns
from annalake.sources.tables import BRONZE_COLUMNS
from tests.builders import compact

_CHARACTERS = st.sampled_from('ab1e.-,:[]{} "\\/\n\té😀') | st.characters(
    min_codepoint=32, codec="utf-8"
)
_TEXT = st.text(_CHARACTERS, max_size=8)
_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXT, children, max_size=3),
    max_leaves=8,
)
_DOCUMENTS = st.lists(
    st.dictionaries(_TEXT, _JSON, max_size=4), min_size=20, max_size=30
)
_HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def parse(spark):
    def run(*lines: str) -> list[dict]:
        numbered_lines = spark.createDataFrame(
            list(enumerate(lines)), "number int, line_text string"
        )
        return parse_lines(numbered_lines).toArrow().sort_by("number").to_pylist()

    return run


def test_parses_line_into_all_bronze_columns(parse):
    line = (
        '{"uuid": "u-1", "read_timestamp": "2026-02-05T17:00:01.000002Z", "source_timestamp": '
        '"2026-02-05T18:30:00+02:00", "object": "users", "read_method": "log", "stream_name": "main", '
        '"sort_keys": [1770309000, 12], "source_metadata": {"is_deleted": true, "lsid": null}, '
        '"payload": {"name": "Zo\\u00eb  B", "_id": "a"}, "trace": {}}'
    )
    (row,) = parse(line)
    assert row["reason"] is None
    assert {name: row[name] for name in BRONZE_COLUMNS} == {
        "uuid": "u-1",
        "read_ts": datetime(2026, 2, 5, 17, 0, 1, 2),
        "source_ts": datetime(2026, 2, 5, 16, 30),
        "object": "users",
        "read_method": "log",
        "stream_name": "main",
        "sort_keys": "[1770309000,12]",
        "source_metadata": '{"is_deleted":true,"lsid":null}',
        "payload": '{"name":"Zoë  B","_id":"a"}',
        "update_description": None,
        "raw_json": compact(json.loads(line)),
    }


def test_rejects_lines_that_are_not_a_single_json_object(parse):
    lines = [
        *(
            '{"a": 1',
            '{"a": 1}{"a": 1}',
            '{"a": 1}, {"a": 1}',
            '{"a": 1}, 5] ',
            '{"a": 1} x',
            '{"a": 1,}',
            "{'a': 1}",
        ),
        *(
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1.10, "b": 01}',
            '{"a": 1.10, 5: 1}',
            '{"a": "raw\ttab"}',
        ),
        *('[{"a": 1}]', '"{}"', "null", "17"),
    ]
    assert {row["line_text"]: row["reason"] for row in parse(*lines)} == dict.fromkeys(
        lines, "not_json_object"
    )


def test_rejection_reason_reports_first_invalid_timestamp(parse):
    rows = parse(
        '{"read_timestamp": "soon", "source_timestamp": ""}',
        '{"read_timestamp": null, "source_timestamp": 1770309000}',
        " {} \r",
    )
    assert [row["reason"] for row in rows] == [
        "bad_read_timestamp",
        "bad_source_timestamp",
        None,
    ]


def test_preserves_numeric_literals_verbatim(parse):
    payload = '{"n":[0.00051,1.10,1e-05,1E999,-0,12345678.5,38.0,0.12345678901234567890],"text":"a: 1.10, \\" 2e3"}'
    (row,) = parse(f'{{"uuid": 1.50, "payload": {payload}}}')
    assert (row["uuid"], row["payload"]) == ("1.50", payload)


@pytest.mark.parametrize("number", ["1", "1.10"])
def test_preserves_strings_that_resemble_escaped_numbers(parse, number):
    marker = f"#{'0' * 32}#"
    for text in ("number-as-written:7", f"{marker}7{marker}"):
        line = f'{{"uuid":"{text}","object":{{"n":{number}}},"payload":{{"notes":"{text}","n":{number}}}}}'
        (row,) = parse(line)
        assert (row["uuid"], row["object"], row["raw_json"]) == (
            text,
            f'{{"n":{number}}}',
            line,
        )
        assert row["payload"] == f'{{"notes":"{text}","n":{number}}}'


def test_json_column_preserves_quotes_of_string_value(parse):
    (row,) = parse(
        '{"payload": "{\\"_id\\": \\"a\\"}", "sort_keys": {"sort_keys": "inner"}}'
    )
    assert (row["payload"], row["sort_keys"]) == (
        '"{\\"_id\\": \\"a\\"}"',
        '{"sort_keys":"inner"}',
    )


def test_malformed_payload_yields_null_fields_regardless_of_error_position(spark):
    def is_json(text: str) -> bool:
        with suppress(ValueError):
            return bool(json.loads(text))
        return False

    valid_json = '{"_id":"a","other":{"list":[1,"b\\n"]},"address":{"street":"Way","new":true,"country":"Isk"},"phone":1}'
    mutations = {
        valid_json[:i] + char + valid_json[i + 1 :]
        for i in range(len(valid_json) + 1)
        for char in ("", *'x",{}:')
    }
    malformed = [
        text
        for text in mutations | {valid_json[:i] for i in range(len(valid_json))}
        if not is_json(text)
    ]
    payloads = spark.createDataFrame(
        zip([valid_json, '{"_id":"b","address":"text"}', *malformed]), "payload string"
    )
    assert extract_event_columns(payloads, "_id", "country").dropna(
        how="all"
    ).collect() == [("a", "Isk"), ("b", None)]


def test_long_string_is_not_truncated(parse):
    document = {"tiny": 1e-07, "notes": 'é "😀" \\uD83D\\uDE00\n' * 20_000}
    (row,) = parse(json.dumps({"payload": document}))
    assert row["payload"] == compact(document)


def test_as_skeletons_drops_long_truncated_line(spark):
    line = json.dumps({"notes": '"quoted" ' * 200_000, "size": -12.5})
    texts = spark.createDataFrame(zip([line, line[:-50]]), "text string")
    assert as_skeletons(texts, "text").collect() == [('{"notes":"","size":1.1}',)]


@_HYPOTHESIS_SETTINGS
@given(documents=_DOCUMENTS)
def test_minifies_arbitrary_json_losslessly(parse, documents):
    rows = parse(*(json.dumps({"payload": document}) for document in documents))
    assert [row["payload"] for row in rows] == list(map(compact, documents))


@_HYPOTHESIS_SETTINGS
@given(documents=_DOCUMENTS)
def test_extracted_fields_match_recursive_traversal(spark, documents):
    type_names = {
        str: "string",
        int: "integer",
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "object",
    }

    def walk(document: dict, prefix: str = ""):
        for key, value in document.items():
            yield prefix + key, type_names.get(type(value), "null")
            if isinstance(value, dict):
                yield from walk(value, f"{prefix}{key}.")

    documents = [*documents, json.loads('{"a":' * 40 + "1" + "}" * 40)]
    texts = spark.createDataFrame(
        list(enumerate(map(json.dumps, documents))), "number int, text string"
    )
    actual = {
        row.number: sorted(map(tuple, row.fields))
        for row in with_fields(as_skeletons(texts, "text")).collect()
    }
    assert actual == {
        i: sorted(set(walk(document))) for i, document in enumerate(documents)
    }
