"""End-to-end CLI tests, from raw files to reports. All input files, including the malformed lines, are synthetic."""

import json
from pathlib import Path

import pytest

from starmatch import cli
from starmatch.plans.staging import literal_table
from starmatch.queries.catalog import all_queries
from starmatch.sources.reports import Report
from starmatch.sources.store import StoredTable
from tests.support import assert_rows_equal, configured

RATING_LINES = [
    "u1,A,5",
    "u2,A,3",
    "user_id,business_id,stars",
    "u1,B,5",
    "u2,B,3",
    "u3,B,many",
    "broken",
    "u3,C,1",
]
REQUEST_LINES = [
    "user_id,business_id",
    "u3,new",
    "new,A,4.0",
    "nonsense",
    '"u1", A',
    "u1,",
    "new,A",
]
USER_PROFILES = [
    {"user_id": user, "average_stars": stars}
    for user, stars in (("u1", 5), ("u2", 3), ("u3", 1))
]


@pytest.fixture
def folder(tmp_path):
    files = {
        "train.csv": RATING_LINES,
        "requests.csv": REQUEST_LINES,
        "user.json": [*map(json.dumps, USER_PROFILES), '{"user_id": "cut off'],
        "business.json": [json.dumps({"business_id": business}) for business in "ABC"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    return tmp_path


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main(["--log-level", "ERROR", *map(str, args)])
        return capsys.readouterr().out.splitlines()[-1]

    return run_command


def read_report_lines(folder):
    parts = [
        part.read_text().splitlines() for part in sorted(Path(folder).glob("*.csv"))
    ]
    assert len({lines[0] for lines in parts}) == 1
    return [parts[0][0], *(line for lines in parts for line in lines[1:])]


def rejected(spark, output_dir):
    return StoredTable(spark, output_dir / "rejected").read().drop("source_file")


def test_similar_businesses_ignores_stars_and_rerun_overwrites_report(
    spark, run, folder
):
    header = "business_id_1, business_id_2, similarity"
    output_dir = folder / "out"
    assert read_report_lines(
        run("similar-businesses", folder / "train.csv", output_dir)
    ) == [header, "A,B,0.6666666666666666"]
    run(
        "similar-businesses",
        folder / "train.csv",
        output_dir,
        "--threshold",
        0.9,
        "--single-file",
    )
    assert read_report_lines(Report(output_dir).current_folder(spark)) == [header]
    assert_rows_equal(rejected(spark, output_dir), [("ratings", 7, "short", "broken")])


def test_item_based_report_preserves_request_order_and_ids(spark, run, folder):
    lines = read_report_lines(
        run("item-based", folder / "train.csv", folder / "requests.csv", folder / "out")
    )
    assert lines[0] == "user_id, business_id, prediction"
    assert lines[1:] == [
        "u3,new,1.0",
        "new,A,4.0",
        '"u1", A,2.5',
        "u1,,5.0",
        "new,A,4.0",
    ]
    expected = [
        ("ratings", 6, "bad_stars"),
        ("ratings", 7, "short"),
        ("requests", 4, "short"),
    ]
    assert_rows_equal(rejected(spark, folder / "out").drop("line_text"), expected)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["model-based"], [3, 3, 3, 5, 1]),
        (["hybrid", "--model-weight", 0.5, "--min-support", 2], [2.75, 3.5, 3.5, 5, 1]),
    ],
)
def test_model_reports_are_sorted_by_user_and_business(
    spark, run, folder, command, expected
):
    paths = (folder, folder / "requests.csv", folder / "out")
    header, *lines = read_report_lines(
        run(*command, *paths, "--ratings-file", "train.csv", "--trees", 2)
    )
    pairs, predictions = zip(*(line.rsplit(",", 1) for line in lines))
    assert header == "user_id, business_id, prediction"
    assert pairs == ('"u1", A', "new,A", "new,A", "u1,", "u3,new")
    assert list(map(float, predictions)) == pytest.approx(expected)
    assert (
        rejected(spark, folder / "out")
        .filter("file_kind = 'users' AND status = 'malformed'")
        .count()
        == 1
    )


def test_load_is_idempotent(spark, run, folder):
    for _ in range(2):
        run("load", folder, folder / "out", "--ratings-file", "train.csv")
    table_names = ("ratings", "requests", "users", "businesses", "rejected")
    assert [
        StoredTable(spark, folder / "out" / name).read().count() for name in table_names
    ] == [5, 5, 3, 3, 4]


def test_missing_input_file_fails_before_writing_output(run, folder):
    with pytest.raises(FileNotFoundError, match="ratings.csv"):
        run("load", folder, folder / "out")
    assert not (folder / "out").exists()


@pytest.mark.parametrize("name", ["rating_matrix", "user_rating_means"])
def test_query_command_writes_result_as_parquet(spark, run, odd_tables, tmp_path, name):
    stored_df = spark.read.parquet(run("query", name, odd_tables, tmp_path))
    assert_rows_equal(stored_df, all_queries()[name](spark, odd_tables).collect())


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_report_part_files_are_sorted_and_only_ids_with_commas_are_quoted(
    spark, tmp_path
):
    rows = [(f"u{i:03d}", "b", i / 3) for i in reversed(range(200))] + [
        ("x,y", "b", 1.0)
    ]
    report = Report(tmp_path)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        report.write_predictions(
            literal_table(
                spark, rows, "user_id STRING, business_id STRING, prediction DOUBLE"
            )
        )
    assert len(list(Path(report.current_folder(spark)).glob("*.csv"))) > 1
    expected = [f"u{i:03d},b,{i / 3}" for i in range(200)] + ['"x,y",b,1.0']
    assert read_report_lines(report.current_folder(spark))[1:] == expected
