"""Synthetic edge-case dataset with deliberately corrupted values.

Values are sampled from small pools, so that ties, duplicates and boundary values are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from repotally.schemas import NUMBER_FIELDS, FIELD_TO_COLUMN

INT_MAX = 2**31 - 1

ORGS = [
    *("acme", "Acme", "ACME ", "bolt", "Éclair", "éclair"),
    *("unknown", "", "# x", "ｚ", "🧩", "a'b%s"),
]
IDS = [*range(1, 40), 0, -5, 2**40, 2**63 - 1, -(2**63)]
NAMES = [
    "docs",
    "Docs",
    "site",
    "api-ks",
    "İnvor",
    "x\ny",
    'q"\\',
    "",
    "unknown",
    "UNKNOWN",
    None,
]
LANGUAGES = ["Gorm", "Gorm", "gorm", "Gorm ", "Zel++", "Énvar", "", "unknown", None]
COUNTS = [0, 0, 1, 2, 7, 49, 50, 57, 100, 1000, INT_MAX, -1, -INT_MAX - 1, None]
TIMES = [
    *(f"{year}-03-01T00:00:00Z" for year in (2015, 2016, 2016, 2019, 2020, 2023, 2024)),
    "2020-02-29T23:59:59Z",
    "2021-01-01T00:00:00Z",
    "2023-02-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "2999-12-31T23:59:59Z",
    "0000-01-01T00:00:00Z",
    "2021-02-29T00:00:00Z",
    "2020-01-01T24:00:00Z",
    "2020-01-01T23:59:60Z",
    "2020-01-01T00:00:00Z\n",
    "2020-01-01T00:00:00+02:00",
    "2020-1-1T0:0:0Z",
    "２０２０-01-01T00:00:00Z",
    "2020-01-01",
    "20",
    "",
    None,
]
URL_TEMPLATES = [
    *["https://code.example/{}/r"] * 10,
    "https://code.example/{}",
    "https://code.example/{};v=2",
    "https://[::1]:80/{}/r",
    "https://[bad/{}/r",
    "code.example/{}/r",
    " //h/\t{}/r?x#y",
    "https://h//{}/r",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    *("7", " +8 ", "-0", "1.2k", "", " ", "1e3", "٣", "3000000000"),
    *(1.5, 2.0, 2**31, True, [1]),
]
NON_STRING_VALUES = [5, -2.5, False, {"primary": "gm", "id": 3}, ["a", {"b": ":"}]]
NO_RECORD_PAYLOADS = [
    *["[]"] * 4,
    *(
        None,
        "",
        " \n",
        " [ ] ",
        "null",
        "42",
        '"text"',
        "[null]",
        "[1]",
        "[[]]",
        "<html>",
    ),
    *('{"message":"Slow down"}', '[{"id":1},2]', '[{"id":1}] tail', '{"id":1}{"id":2}'),
]
POLL_TIMES = [
    datetime(*datetime_parts, tzinfo=UTC) + timedelta(microseconds=offset_micros)
    for datetime_parts in [
        (2024, 1, 1),
        (2024, 1, 8),
        (2024, 1, 8, 1),
        (2024, 2, 1),
        (2024, 4, 1),
    ]
    for offset_micros in (-1, 0, 60_000_000)
]


def _random_record(rng):
    url_template = rng.choice(URL_TEMPLATES)
    return {
        "id": rng.choice([*IDS, None, None, *[7] * 15]),
        "name": rng.choice(NAMES),
        **{
            name: rng.choice(TIMES)
            for name in ("created_at", "updated_at", "pushed_at")
        },
        "html_url": url_template and url_template.format(rng.choice(ORGS)),
        "language": rng.choice(LANGUAGES),
        **{name: rng.choice(COUNTS) for name in NUMBER_FIELDS[1:]},
    }


def _random_json_object(rng):
    fields = [field for field in _random_record(rng).items() if rng.random() > 0.05]
    if rng.random() < 0.5:
        fields.append(("id", rng.randrange(100, 160)))
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        corrupt_field = rng.choice(
            [
                (rng.choice(NUMBER_FIELDS), rng.choice(EDGE_CASE_NUMBERS)),
                (
                    rng.choice(["name", "language", "ID", "owner", "a:"]),
                    rng.choice(NON_STRING_VALUES),
                ),
            ]
        )
        fields.insert(rng.randrange(len(fields) + 1), corrupt_field)
    key_separator = rng.choice([":", ": ", " :\n"])
    encoded_fields = (
        json.dumps(key)
        + key_separator
        + json.dumps(value, ensure_ascii=rng.random() < 0.5)
        for key, value in fields
    )
    return "{" + ",".join(encoded_fields) + "}"


def _random_payload(rng):
    random_value = rng.random()
    if random_value < 0.3:
        return rng.choice(NO_RECORD_PAYLOADS)
    if random_value < 0.4:
        return " " + _random_json_object(rng)
    length = rng.randint(1, 6)
    elements = [
        _random_json_object(rng) if rng.random() < 0.9 else "null"
        for _ in range(length)
    ]
    payload = "[" + ",\n".join(elements) + "]"
    return payload[: rng.randrange(len(payload))] if random_value < 0.5 else payload


def _random_feed_time(rng):
    midnight = datetime(2024, 7, rng.choice([5, 8]), tzinfo=UTC)
    offset_micros = rng.choice([0, 0, 0, 1])
    return midnight + timedelta(
        minutes=10 * rng.randint(-6, 6), microseconds=offset_micros
    )


def _random_stored_row(rng):
    row = {
        FIELD_TO_COLUMN.get(name, name): value
        for name, value in _random_record(rng).items()
    }
    non_null_defaults = {
        "id": 7,
        "name": "unknown",
        "size": 0,
        "htmlUrl": "",
        "language": "unknown",
    }
    fill_values = {
        name: default
        for name, default in non_null_defaults.items()
        if row[name] is None
    }
    return {**row, **fill_values, "owner": rng.choice([*ORGS, "gone", "also-gone"])}


def _random_snapshot(rng, snapshot_id):
    row = {"snapshot_id": snapshot_id, "org": rng.choice(ORGS), **_random_record(rng)}
    if rng.random() < 0.3:
        # A sparser subset, so ids and organisations form many small connected components, not one.
        row.update(id=rng.randrange(200, 290), org=f"org-{rng.randrange(110)}")
    return {**row, "seen_at": rng.choice(POLL_TIMES)}


def generate_edge_case_tables(seed):
    """Generate unordered rows for the five tables of a dataset."""
    rng = random.Random(seed)
    padding = ["", "", " ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\r"]
    org_names = [*ORGS, *(f"org-{i}" for i in range(12))]
    numbered_orgs = zip(
        rng.sample(range(1, 500), 40), rng.choices([*org_names, "never"], k=40)
    )
    lines = [
        {"line_no": line_no, "line": rng.choice(padding) + name + rng.choice(padding)}
        for line_no, name in numbered_orgs
    ]
    responses = [
        {
            "fetch_id": fetch_id,
            "org": rng.choice([*org_names, *["acme"] * 10]),
            "fetched_at": _random_feed_time(rng),
            "status_code": rng.choice([*[200] * 9, 403, 429, 500, None]),
            "body": _random_payload(rng),
        }
        for fetch_id in rng.sample(range(10**12), 120)
    ]
    messages = []
    for seq, position in zip(
        rng.sample(range(10**12), 150), rng.sample(range(200), 150)
    ):
        fetch = rng.choice(responses)
        delay = timedelta(
            minutes=rng.choice([0, 3, 10]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        payload = fetch["body"] if rng.random() < 0.7 else _random_payload(rng)
        messages.append(
            {
                "msg_seq": seq,
                "msg_partition": position % 3,
                "msg_offset": position // 3,
                "msg_time": fetch["fetched_at"] + delay,
                "msg_value": None if payload is None else payload.encode(),
            }
        )
    snapshots = [
        _random_snapshot(rng, snapshot_id)
        for snapshot_id in rng.sample(range(-50, 10**6), 400)
    ]
    repositories = [_random_stored_row(rng) for _ in range(200)]
    return {
        "org_lines": lines,
        "api_responses": responses,
        "topic_messages": messages,
        "repo_snapshots": snapshots + rng.choices(snapshots, k=40),
        "stored_repos": repositories + rng.choices(repositories, k=20),
    }
