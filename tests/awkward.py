"""Random tables dense with edge cases. All data is synthetic, and much of it is deliberately corrupted.

One hot user has a third of the events, one event has dozens of duplicates, timestamps fall on the boundaries that
the queries use, log order differs from event-time order, and every optional value is often missing or invalid.
"""

import json
import random
from datetime import datetime, timedelta

from annalake.sources.landing import minute_folder
from tests.builders import bronze_row, format_iso_timestamp

_ABSENT = object()
_USERS = ["", " a", "A", "a", "é", "￮", "😀", *(f"user-{index}" for index in range(40))]
_BASE_TIMESTAMPS = [
    *(datetime(2025, 12, day) for day in (15, 29)),
    *(datetime(2026, 1, day) for day in (1, 15, 22, 26, 29)),
    *(datetime(2026, 2, day) for day in (1, 5)),
    datetime(2026, 1, 19, 2),
    datetime(2026, 2, 5, 16, 48),
    # This time falls in the daylight saving gap of the test session's time zone.
    datetime(2026, 3, 8, 2, 30),
]
_OFFSETS = [
    timedelta(**{unit: amount})
    for unit, amounts in {
        "microseconds": (-1, 0, 1),
        "minutes": (2, 5, 30, 60, 61),
        "days": (1, 7),
    }.items()
    for amount in amounts
]
_EMAILS = [
    "",
    "plain",
    "a@b@c",
    " Ann@X.example ",
    "ann@x.example",
    "É@x.example",
    "é@x.example",
    "@",
    "a@",
]
_BIRTHDAYS = ["1996-01-01", "2031-05-17", "1500-02-28", "2023-02-29", "1987-1-1", ""]
_UPDATES = [{}, {"email": "new@x.example"}, {"phone": None, "a.b": 1}]
_COORDINATES = [0, 90, -90.5, 180, 181, 12.25, "12.25", "1e1", "9,9", "", "NaN", True]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = [_event(rng, index) for index in range(420)]
    redelivered_events = [
        event
        | {
            "read_timestamp": format_iso_timestamp(
                _random_timestamp(rng) + timedelta(seconds=7)
            )
        }
        | rng.choice(
            [
                {},
                {"object": "users"},
                {"payload": _document(rng)},
                {"source_timestamp": format_iso_timestamp(_random_timestamp(rng))},
            ]
        )
        for event in rng.sample(events, 40)
    ]
    distinct_rows = [
        _maybe_corrupt_json(rng, bronze_row(event))
        for event in events + redelivered_events
    ]
    ingested_rows = [
        *distinct_rows,
        *rng.choices(distinct_rows, k=30),
        *[distinct_rows[0]] * 60,
    ]
    rng.shuffle(ingested_rows)
    logins = [
        {
            "login_id": login_id,
            "user_id": rng.choice(
                [_random_user_id(rng), _random_user_id(rng), "stranger"]
            ),
            "login_ts": _maybe_edge_case(rng, _random_timestamp(rng), None),
            "channel": rng.choice(["app", None]),
        }
        for login_id in range(300)
    ]
    return {
        "users_cdc": ingested_rows,
        "cdc_lines": _lines(
            rng,
            rng.sample(events, 40) + [_event(rng, index) for index in range(500, 640)],
        ),
        "users_export": [
            _make_export_row(rng, user_id)
            for user_id in ["hot", "silent", *rng.sample(_USERS, 30)]
        ],
        "user_logins": logins + rng.sample(logins, 20),
        "ingest_runs": [
            _make_ingest_attempt(rng, attempt_id) for attempt_id in range(7)
        ],
    }


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return default if rng.random() < 0.75 else rng.choice(edge_cases)


def _drop_absent_fields(**fields: object) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS)


def _random_user_id(rng: random.Random) -> str | None:
    return "hot" if rng.random() < 1 / 3 else rng.choice([None, None, *_USERS])


def _document(rng: random.Random) -> dict:
    user_id = _random_user_id(rng)
    address = _drop_absent_fields(
        street=_maybe_edge_case(rng, "1 Mill Way", 'Quote " and\nbreak \\', None),
        streetName="Mill Way",
        buildingNumber=_maybe_edge_case(rng, "1", 7, _ABSENT),
        zipcode=_maybe_edge_case(rng, "01234", 1234),
        country=_maybe_edge_case(
            rng,
            rng.choice(["Velmark", "Isk"]),
            "",
            "isk",
            "Ånn Land 😀",
            "+999 1234",
            None,
            _ABSENT,
        ),
        latitude=_maybe_edge_case(rng, rng.randrange(-80, 80) / 4, *_COORDINATES, None),
        longitude=_maybe_edge_case(
            rng, rng.randrange(-80, 80) / 4, *_COORDINATES, _ABSENT
        ),
    )
    domain = rng.choice(
        ["postbox.example", "postbox.example", "inkwell.example", "büro.example"]
    )
    return _drop_absent_fields(
        _id=user_id if user_id is not None else rng.choice([None, _ABSENT]),
        firstname=_maybe_edge_case(rng, "Ann", "Velm", "Land 😀", "", None),
        lastname=_maybe_edge_case(rng, "Lee", "post", 12, _ABSENT),
        email=_maybe_edge_case(
            rng, f"{user_id}@{domain}", rng.choice(_EMAILS), None, _ABSENT
        ),
        phone=_maybe_edge_case(
            rng, _ABSENT, "+999 1234", f"({rng.randrange(30)})", "none", "", None
        ),
        birthday=_maybe_edge_case(rng, "1987-12-31", *_BIRTHDAYS, None),
        address=_maybe_edge_case(
            rng, address, "Mill Way 1, Isk", None, _ABSENT, {}, [address]
        ),
        website=_maybe_edge_case(rng, "https://ann.example/", None),
        extra=_maybe_edge_case(
            rng,
            _ABSENT,
            {"a": {"b": {"c": {"d": 1}}}, "a.b": None},
            {"a": 1.5},
            '{"a":1}',
            [{"x": 1}],
        ),
    )


def _event(rng: random.Random, index: int) -> dict:
    change_type = rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
    metadata = _drop_absent_fields(
        change_type=_maybe_edge_case(
            rng, change_type, change_type, change_type.lower(), None
        ),
        is_deleted=_maybe_edge_case(
            rng,
            change_type == "DELETE",
            "true",
            "false",
            "TRUE",
            0,
            True,
            False,
            None,
            _ABSENT,
        ),
    )
    update_description = _drop_absent_fields(
        updatedFields=_maybe_edge_case(rng, rng.choice(_UPDATES), [], "x", None),
        removedFields=_maybe_edge_case(
            rng, [], ["email"], ["website", 5, None, ["phone"]], "phone", _ABSENT
        ),
    )
    sort_keys = [rng.choice([9, 10, 11, 100]), rng.choice([0, 2, 10, 2796, 25191])]
    return _drop_absent_fields(
        uuid=f"{rng.choice('aAé')}-{index}",
        read_timestamp=format_iso_timestamp(_random_timestamp(rng)),
        source_timestamp=_maybe_edge_case(
            rng,
            format_iso_timestamp(_random_timestamp(rng)),
            format_iso_timestamp(_random_timestamp(rng)),
            format_iso_timestamp(_random_timestamp(rng)),
            None,
            _ABSENT,
        ),
        object=_maybe_edge_case(
            rng,
            "users",
            "users",
            "users",
            "users",
            "Users",
            "users ",
            "",
            None,
            "a/b=é%",
        ),
        read_method="change-stream",
        stream_name=rng.choice(["one", "one", "two", None]),
        sort_keys=_maybe_edge_case(
            rng, sort_keys, sort_keys[:1], [], None, [None, 1], [*sort_keys, 3], [-5, 1]
        ),
        source_metadata=_maybe_edge_case(rng, metadata, metadata, metadata, None),
        payload=_maybe_edge_case(
            rng, _document(rng), _document(rng), _document(rng), None, [], "text"
        ),
        update_description=rng.choice(
            [update_description, update_description, None, _ABSENT]
        ),
    )


def _maybe_corrupt_json(rng: random.Random, row: dict) -> dict:
    """Return the row, occasionally with the text of one JSON column truncated, repeated or otherwise malformed."""
    column_name = rng.choice(
        ["payload", "payload", "source_metadata", "sort_keys", "update_description"]
    )
    if not (text := row[column_name]) or rng.random() < 0.85:
        return row
    offset = rng.randrange(len(text))
    without_colon = text[:offset] + text[offset:].replace(":", "", 1)
    return row | {
        column_name: rng.choice(
            [text[:offset], text + text, f"{text}}}", without_colon]
        )
    }


def _lines(rng: random.Random, events: list[dict]) -> list[dict]:
    minutes = [
        (16, 19),
        (16, 20),
        (16, 21),
        (16, 23),
        (16, 24),
        (16, 25),
        (18, 16),
        (18, 17),
        (23, 59),
    ]
    folders = [minute_folder(datetime(2026, 2, 5, *minute)) for minute in minutes]
    paths = [
        f"{folder}/events-{suffix}.jsonl"
        for folder in folders
        for suffix in ("0", "a b:%")
    ] + [
        "users/2026/02/30/16/20/events-0.jsonl",
        "users/2026/2/5/16/20/events-0.jsonl",
        "users/2026/02/05/16/22/events-0.jsonl.tmp",
        "users/2026/02/05/16/22/deeper/events-0.jsonl",
        "staging/2026/02/05/16/22/events-0.jsonl",
    ]
    texts = []
    for event in events + rng.sample(events, 20):
        text = json.dumps(event, ensure_ascii=rng.random() < 0.5)
        malformed_lines = [
            text[:-9],
            text + text,
            f"{text},{text}",
            f"{text}]",
            f"[{text}]",
            "",
            " \t",
            "null",
            "{'uuid': 1}",
        ]
        timestamps = [
            "2026-02-05T18:00:00+02:00",
            "2026-02-30T00:00:00Z",
            "2026-02-05",
            "",
            17,
        ]
        timestamp_field = rng.choice(["read_timestamp", "source_timestamp"])
        overrides = {
            "uuid": f"again-{len(texts)}",
            timestamp_field: rng.choice(timestamps),
        }
        texts.append(
            _maybe_edge_case(
                rng,
                text,
                f"  {text} \r",
                rng.choice(malformed_lines),
                json.dumps(event | overrides),
                "{}",
            )
        )
    lines = [(rng.choice(paths), text) for text in texts] + [
        ("users/2026/02/05/18/18/events-0.jsonl", "")
    ]
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "landed_at": datetime(2026, 2, 5, 16, 30),
            "line_text": text,
        }
        for line_no, (path, text) in enumerate(lines, 1)
    ]


def _make_export_row(rng: random.Random, user_id: str) -> dict:
    return {
        "_id": user_id,
        "firstname": "Ann",
        "lastname": "Lee",
        "email": _maybe_edge_case(rng, f"{user_id}@postbox.example", None),
        "birthday": "junk",
        "address": _maybe_edge_case(
            rng, {"country": "Velmark", "city": "Tasolda"}, None
        ),
        "exported_at": datetime(2026, 1, 19, 2) + rng.choice(_OFFSETS[:6]),
    }


def _make_ingest_attempt(rng: random.Random, attempt_id: int) -> dict:
    return {
        "attempt_id": attempt_id,
        "logical_minute": datetime(
            2026, 2, 5, 16, rng.randrange(20, 26), rng.choice([0, 42])
        ),
        "try_number": 1,
        "run_state": rng.choice(["success", "success", "skipped", "failed", "running"]),
        "started_at": datetime(2026, 2, 5, 16, rng.choice([29, 30])),
    }
