"""Small input tables that cover edge cases. All data, including the malformed rows, is synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmatch.sources.json_lines import BUSINESS_FLAGS

NAN, INFINITY = float("nan"), float("inf")
START_TIME = datetime(2024, 3, 8, tzinfo=timezone.utc)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_RATING_FIELDS = {"user_id": _TEXT, "business_id": _TEXT, "stars": _DOUBLE}
_LINE_FIELDS = {"line_no": _LONG, "line_text": _TEXT}
ARROW_SCHEMAS = {
    "ratings": {"rating_id": _LONG, **_RATING_FIELDS},
    "rating_requests": {"request_id": _LONG, **_RATING_FIELDS},
    "rating_feed": {
        "event_id": _LONG,
        **_RATING_FIELDS,
        "rated_at": _TIME,
        "received_at": _TIME,
    },
    "user_profiles": {
        "line_no": _LONG,
        "user_id": _TEXT,
        "review_count": _LONG,
        "average_stars": _DOUBLE,
    },
    "business_profiles": {
        "line_no": _LONG,
        "business_id": _TEXT,
        "city": _TEXT,
        "stars": _DOUBLE,
        "latitude": _DOUBLE,
        "longitude": _DOUBLE,
        "review_count": _LONG,
        "is_open": _LONG,
        "attributes": pa.struct({name: _TEXT for name in BUSINESS_FLAGS}),
        "categories": _TEXT,
    },
    "rating_lines": _LINE_FIELDS,
    "request_lines": _LINE_FIELDS,
    "user_lines": _LINE_FIELDS,
    "business_lines": _LINE_FIELDS,
}

# Some IDs differ only in case or whitespace, sort differently by code point and by UTF-16 code unit, or are in both lists.
USERS = [f"u{i:02d}" for i in range(70)] + [
    "U01",
    "u01 ",
    "",
    "b01",
    "～",
    "\U0001f35c",
]
BUSINESSES = [f"b{i:02d}" for i in range(36)] + ["B01", " b01", "", "～", "\U0001f35c"]


def write(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in ARROW_SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(ARROW_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = _ratings(rng)
    businesses = sorted(
        {business for _, business, _ in ratings if business is not None}
    )
    requests = [_random_rating(rng, businesses) for _ in range(300)] + rng.sample(
        ratings, 40
    )
    requests += [("bot", business, 4.0) for business in businesses[::3]] + requests[:15]
    user_profiles = _generate_user_profiles(rng)
    business_profiles = _generate_business_profiles(rng, businesses)
    tables = {
        "ratings": ratings,
        "rating_requests": requests,
        "user_profiles": user_profiles,
        "business_profiles": business_profiles,
        "rating_lines": _generate_csv_lines(rng, ratings[::2]),
        "request_lines": _generate_csv_lines(rng, requests[::3]),
        "user_lines": _generate_json_lines(
            rng,
            [
                dict(zip(("user_id", "review_count", "average_stars"), row))
                for row in user_profiles
            ],
        ),
        "business_lines": _generate_json_lines(
            rng,
            [
                _to_business_json_object(row)
                for row in _generate_business_profiles(rng, businesses[5:])
            ],
        ),
    }
    tables_with_ids = {
        name: _assign_ids_and_shuffle(rng, rows) for name, rows in tables.items()
    }
    feed = _generate_rating_feed(rng, ratings, businesses)
    unrated_profiles = _generate_business_profiles(
        rng, [f"unrated{i:02d}" for i in range(30)]
    )
    all_business_profiles = tables_with_ids["business_profiles"] + [
        (10_000 + i, *row) for i, row in enumerate(unrated_profiles)
    ]
    return {
        **tables_with_ids,
        "rating_feed": feed,
        "business_profiles": [
            (*row, _random_categories(rng)) for row in all_business_profiles
        ],
    }


def _random_categories(rng: random.Random) -> str | None:
    tags = rng.choices(
        ["Café", "CAFÉ", " café ", "Cafe", "Bar", "Diner", "Garage", " ", ""],
        k=rng.randrange(5),
    )
    return rng.choice([", ", ","]).join(tags) if rng.random() < 0.95 else None


def _random_stars(rng: random.Random) -> float | None:
    if rng.random() < 0.06:
        return rng.choice([None, NAN, INFINITY, 0.0, -1.0, 0.5, 45.0])
    return rng.choice([1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 4.5, 5.0, 5.0])


def _random_rating(rng: random.Random, businesses: list[str]) -> tuple:
    business = rng.choice(
        businesses + BUSINESSES[:10] * 5 + ["hot"] * 15 + ["new business", None] * 3
    )
    return rng.choice(USERS + ["new user", None] * 4), business, _random_stars(rng)


def _ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        (user, business)
        for rank, business in enumerate(BUSINESSES)
        for user in USERS
        if rng.random() < 0.85 / (1 + rank / 3) ** 1.1
        or (rank < 4 and rng.random() < 0.5)
    ]
    pairs += [(user, "hot") for user in USERS[3:]] + [
        (user, "hot twin") for user in USERS[:-20]
    ]
    pairs += [(user, f"copy{i:02d}") for i in range(14) for user in USERS[10:13]]
    pairs += [
        (f"walker{step + offset:02d}", f"chain{step * 7 % 18:02d}")
        for step in range(18)
        for offset in range(3)
    ]
    pairs += [
        ("loner", "lonely"),
        ("loner", "lonely too"),
        ("bot", "bot only"),
        (None, "hot"),
        ("u01", None),
    ]
    pairs += [("bot", business) for business in BUSINESSES] + [
        ("second bot", business) for business in BUSINESSES[::2]
    ]
    rows = [(*pair, _random_stars(rng)) for pair in pairs + rng.sample(pairs, 80)]
    rows += [(user, "all fives", 5.0) for user in USERS[20:50]] + [
        (user, "all ones", 1.0) for user in USERS[30:55]
    ]
    rows += [("u02", "hot", 4.0)] * 25
    rng.shuffle(rows)
    return rows


def _generate_rating_feed(
    rng: random.Random, ratings: list[tuple], businesses: list[str]
) -> list[tuple]:
    rows = [_random_rating(rng, businesses) for _ in range(250)] + [
        (*row[:2], _random_stars(rng)) for row in ratings[:60]
    ]
    rows += [
        (user, business, 3.0) for user in USERS[:30] for business in ("rising", "b09")
    ] * 2
    events = []
    for event_id, *rating in _assign_ids_and_shuffle(rng, rows):
        rated_at = START_TIME + timedelta(
            hours=rng.randrange(0, 120, 4), seconds=rng.choice([0, 0, 1, -1])
        )
        delay = rng.choice(
            [
                timedelta(minutes=-5),
                timedelta(hours=72),
                timedelta(hours=72, microseconds=1),
            ]
        )
        events.append(
            (
                event_id,
                *rating,
                None if rng.random() < 0.03 else rated_at,
                rated_at + delay,
            )
        )
    return events + rng.sample(events, 40)


def _generate_user_profiles(rng: random.Random) -> list[tuple]:
    return [
        (
            user,
            rng.choice([None, 0, 3, 40, 900]),
            rng.choice([None, NAN, -INFINITY, 2.25, 3.5, 4.0, 4.75]),
        )
        for user in USERS[4:] + USERS[::5] + [None, "never rates"]
    ]


def _generate_business_profiles(
    rng: random.Random, businesses: list[str]
) -> list[tuple]:
    def random_coordinates() -> tuple:
        nearby = (45 + rng.uniform(0, 0.012), 7 + rng.uniform(0, 0.012))
        at_date_line = (0.0, rng.choice([179.999, -179.999]))
        at_pole = (89.999, rng.uniform(-180, 180))
        return rng.choice(
            [nearby] * 4
            + [at_date_line, at_pole] * 2
            + [(0.0, 0.0), (-122.0, 45.0), (NAN, None)]
        )

    def random_attributes() -> dict | None:
        flag_values = [
            "True",
            "False",
            "true",
            "false",
            "TRUE",
            "None",
            " True",
            "",
            None,
        ]
        flags = {name: rng.choice(flag_values) for name in BUSINESS_FLAGS}
        return {**flags, "outdoor_seating": None} if rng.random() < 0.9 else None

    cities = ["Évry", "ÉVRY", " évry ", "Evry", "Oslo", "Oslo", " ", None]
    return [
        (
            business,
            rng.choice(cities),
            _random_stars(rng),
            *random_coordinates(),
            12,
            rng.choice([1, 1, 1, 1, 0, None]),
            random_attributes(),
        )
        for business in businesses[2:] + businesses[::4] + [None, "never rated"]
    ]


def _to_business_json_object(profile: tuple) -> dict:
    fields = dict(zip(list(ARROW_SCHEMAS["business_profiles"])[1:], profile))
    flags = fields["attributes"]
    return {
        **fields,
        "attributes": flags
        and {key: flags[name] or False for name, key in BUSINESS_FLAGS.items()},
    }


def _generate_csv_lines(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    edge_case_lines = [
        "user_id,business_id,stars",
        "user_id,business_id",
        "",
        "u01",
        "u01,b02",
        '"u01","b02",4',
        "u03,b04, 2 ,x",
    ]
    for line in edge_case_lines * 2:
        lines.insert(rng.randrange(len(lines)), line)
    return [(line,) for line in lines]


def _generate_json_lines(rng: random.Random, objects: list[dict]) -> list[tuple]:
    lines = [json.dumps(fields, ensure_ascii=rng.random() < 0.5) for fields in objects]
    lines = [
        line.replace("NaN", '"n/a"')
        .replace("-Infinity", '"4.5"')
        .replace("Infinity", "[4]")
        for line in lines
    ]
    return [
        (line,)
        for line in [*lines, "", "null", "[]", lines[0][:-1], lines[1] + lines[2]]
    ]


def _assign_ids_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Assign increasing IDs with gaps, then shuffle the rows."""
    rows_with_ids = [
        (3 * index + rng.randrange(3) - 20, *row) for index, row in enumerate(rows)
    ]
    rng.shuffle(rows_with_ids)
    return rows_with_ids
