"""Tests for the line parsers and the text file reader. All input lines, valid or malformed, are synthetic."""

import gzip
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmatch.plans.staging import literal_table
from starmatch.sources.csv_lines import parse_rated_pairs, parse_ratings, parse_requests
from starmatch.sources.json_lines import (
    BUSINESS_FLAGS,
    BUSINESS_NUMERIC_FIELDS,
    USER_NUMERIC_FIELDS,
    parse_businesses,
    parse_users,
)
from starmatch.sources.lines import read_lines
from tests.support import assert_rows_equal, configured, to_tuples


def parse_to_dict(spark, parser, lines):
    rows = to_tuples(
        parser(literal_table(spark, [(line,) for line in lines], "line_text STRING"))
    )
    return {
        text: tuple(parsed) if parsed[0] == "ok" or any(parsed[1:]) else parsed[0]
        for text, *parsed in rows
    }


def test_parse_ratings(spark):
    expected = {
        "u,b,4": ("ok", "u", "b", 4.0),
        "u,b, 04.50 ,extra,more": ("ok", "u", "b", 4.5),
        '"u", b ,1.0': ("ok", '"u"', " b ", 1.0),
        "user_id,business_id,stars": "header",
        "user_id,business_id": "header",
        **dict.fromkeys(["", "u,b", "u;b;4", ","], "short"),
        **dict.fromkeys([",b,4", "u,,4", ",,x"], "empty_id"),
        "USER_ID,BUSINESS_ID,STARS": "bad_stars",
    }
    for stars in [
        "",
        "0.5",
        "5.01",
        "-1",
        "+4",
        "4.",
        ".5",
        "4e0",
        "4d",
        "NaN",
        '"4"',
        "\t4",
        "4 ",
        "４",
        "4 4",
    ]:
        expected[f"u,b,{stars}"] = "bad_stars"
    assert parse_to_dict(spark, parse_ratings, expected) == expected


def test_parse_requests(spark):
    expected = {
        "u,b": ("ok", "u", "b"),
        " u,b,anything,at all": ("ok", " u", "b"),
        "u,": ("ok", "u", None),
        ",": ("ok", None, None),
        "user_id,business_id": "header",
        "u": "short",
        "": "short",
    }
    assert parse_to_dict(spark, parse_requests, expected) == expected


def test_parse_rated_pairs_requires_both_ids_but_not_stars(spark):
    expected = {
        "u,b": ("ok", "u", "b"),
        "u,b,NaN": ("ok", "u", "b"),
        "u,,4": "empty_id",
        "u": "short",
    }
    assert parse_to_dict(spark, parse_rated_pairs, expected) == expected


def test_parse_users(spark):
    expected = {
        ' { "average_stars" : 4.5 , "review_count":1e2,"user_id":" \\u00e9\\ud83c\\udf5c"} ': (
            "ok",
            " é🍜",
            100.0,
            4.5,
        ),
        '{"user_id":"u","review_count":"7","average_stars":3}': ("ok", "u", None, 3.0),
        '{"user_id":"u","review_count":true,"average_stars":"NaN"}': (
            "ok",
            "u",
            None,
            None,
        ),
        '{"user_id":"u","review_count":[1],"average_stars":{"a":1,"a":2}}': (
            "ok",
            "u",
            None,
            None,
        ),
        '{"user_id":"u","Review_Count":1,"old":{"average_stars":1}}': (
            "ok",
            "u",
            None,
            None,
        ),
        '{"user_id":1,"user_id":"v","review_count":1,"review_count":"x","average_stars":"x","average_stars":2}': (
            ("ok", "v", None, 2.0)
        ),
        '{"user_id":"","review_count":1e999}': ("ok", "", float("inf"), None),
        '{"user_id":"null"}': ("ok", "null", None, None),
    }
    for line in [
        "{}",
        '{"user_id":7}',
        '{"user_id":["u"]}',
        '{"user_id":"u","user_id":null}',
        '{"a":{"user_id":"u"}}',
    ]:
        expected[line] = "no_id"
    valid_line = '{"user_id":"u"}'
    malformed_lines = [
        "",
        " ",
        "null",
        "7",
        '"u"',
        f"[{valid_line}]",
        valid_line[:-1],
        "{'user_id':'u'}",
        '{"user_id":"u",}',
    ]
    malformed_lines += [
        valid_line + suffix
        for suffix in (
            " x",
            valid_line,
            f",{valid_line}",
            "]",
            ",",
            "}",
            ',{"_seal":"0"}]',
        )
    ]
    malformed_lines += [
        '{"user_id":"u","a":NaN}',
        '{"user_id":"u","a":01}',
        '{"user_id":"u","a":"\\x"}',
        '{"user_id":"\t"}',
    ]
    expected |= dict.fromkeys(malformed_lines, "malformed")
    assert parse_to_dict(spark, parse_users, expected) == expected


def test_parse_businesses_extracts_attribute_flags(spark):
    flags_by_attributes = {
        '{"BusinessAcceptsCreditCards":"True","GoodForKids":false,"HasTV":true,"OutdoorSeating":"false"}': (
            1,
            0,
            1,
            0,
        ),
        '{"BusinessAcceptsCreditCards":"TRUE","GoodForKids":1,"HasTV":["True"],"outdoorseating":true}': (
            None,
        )
        * 4,
        '{"HasTV":true,"Parking":{"GoodForKids":true},"HasTV":"False"}': (
            None,
            None,
            0,
            None,
        ),
        '{"HasTV":true},"attributes":"None"': (None,) * 4,
        '"None","attributes":{"HasTV":false,"HasTV":true}': (None, None, 1, None),
        **dict.fromkeys(
            ["null", "7", '"{\\"HasTV\\":true}"', '[{"HasTV":true}]'], (None,) * 4
        ),
    }
    expected = {
        f'{{"business_id":"b","stars":9,"attributes":{attributes},"is_open":0}}': (
            "ok",
            "b",
            9,
            *[None] * 3,
            0,
            *flags,
        )
        for attributes, flags in flags_by_attributes.items()
    }
    assert parse_to_dict(spark, parse_businesses, expected) == expected


def test_nested_duplicate_key_does_not_affect_other_fields(spark):
    attributes_json = '"attributes":{"Parking":{"lot":1,"lot":2}}'
    lines = [
        f'{{{attributes_json},"business_id":"a"}}',
        f'{{"business_id":"a",{attributes_json},"stars":"4"}}',
    ]
    assert parse_to_dict(spark, parse_businesses, lines) == dict.fromkeys(
        lines, ("ok", "a", *[None] * 9)
    )
    line = '{"review_count":{"n":{"k":1,"k":2}},"user_id":"a","average_stars":4}'
    assert parse_to_dict(spark, parse_users, [line]) == {line: ("ok", "a", None, 4.0)}


def _json_objects(values):
    """Return a strategy for JSON object strings that may contain duplicate keys."""
    keys = st.sampled_from(
        [
            "user_id",
            "business_id",
            "stars",
            *USER_NUMERIC_FIELDS,
            "attributes",
            "HasTV",
            " stars",
        ]
    )
    fields = st.tuples(keys, st.sampled_from(["", " "]), values).map(
        lambda field: '"{}":{}{}'.format(*field)
    )
    return st.lists(fields, max_size=6).map(
        lambda members: "{" + ",".join(members) + "}"
    )


_FLAGS = st.sampled_from([True, False, "True", "false", "4", '"', "\\"])
_SCALARS = (
    _FLAGS | st.none() | st.integers() | st.floats(-1e300, 1e300) | st.text(max_size=5)
).map(json.dumps)
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: _json_objects(inner) | inner.map("[{}]".format),
    max_leaves=6,
)


@st.composite
def profile_lines(draw):
    suffix = draw(_json_objects(_VALUES))[1:]
    line = '{"user_id":"u","business_id":"b"' + "," * (suffix != "}") + suffix
    return line[: draw(st.none() | st.none() | st.integers(0, len(line)))]


@pytest.mark.parametrize(
    ("parser", "id_key", "number_keys", "flag_keys"),
    [
        (parse_users, "user_id", USER_NUMERIC_FIELDS, {}),
        (parse_businesses, "business_id", BUSINESS_NUMERIC_FIELDS, BUSINESS_FLAGS),
    ],
)
def test_profile_parsers_match_stdlib_json(
    spark, parser, id_key, number_keys, flag_keys
):
    lines = []
    flag_values = {"True": 1.0, "true": 1.0, "False": 0.0, "false": 0.0}

    @settings(
        max_examples=400,
        deadline=None,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(line=profile_lines())
    def collect_examples(line):
        lines.append(line)

    def parse_with_stdlib(line):
        try:
            fields = json.loads(line, parse_int=float)
        except ValueError:
            return "malformed"
        attributes = (
            fields["attributes"] if isinstance(fields.get("attributes"), dict) else {}
        )
        numbers = (
            value if isinstance(value, float) else None
            for value in map(fields.get, number_keys)
        )
        flags = (
            flag_values.get(str(attributes.get(key))) for key in flag_keys.values()
        )
        return (
            ("ok", fields[id_key], *numbers, *flags)
            if isinstance(fields[id_key], str)
            else "no_id"
        )

    collect_examples()
    assert parse_to_dict(spark, parser, lines) == {
        line: parse_with_stdlib(line) for line in lines
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, line_end):
    def make_csv_bytes(line_numbers):
        return line_end.join(
            "" if line_no % 50 == 1 else f"u{line_no},b,3" for line_no in line_numbers
        ).encode()

    (tmp_path / "part-9.csv").write_bytes(
        make_csv_bytes(range(1, 300)) + line_end.encode()
    )
    (tmp_path / "part-10.csv.gz").write_bytes(
        gzip.compress(make_csv_bytes(range(300, 320)))
    )
    (tmp_path / "part-11.csv").write_bytes(b"")
    (tmp_path / "part-12.csv").write_bytes(make_csv_bytes(range(320, 700)))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines = read_lines(spark, tmp_path, parse_ratings)
    assert_rows_equal(
        lines.accepted,
        [
            (line_no, f"u{line_no}", "b", 3.0)
            for line_no in range(1, 700)
            if line_no % 50 != 1
        ],
    )
    assert_rows_equal(
        lines.rejected.drop("source_file"),
        [(line_no, "short", "") for line_no in range(1, 700, 50)],
    )
