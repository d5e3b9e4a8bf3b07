"""Tests for the JSON and CSV readers and writers. All malformed records are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starcast.runtime import create_small_dataframe
from starcast.sources import csv_files
from starcast.sources.json_lines import SOURCES, JsonExport, decode, read_json_lines
from starcast.sources.tables import Tables
from tests.comparison import collect_sorted_rows
from tests.samples import make_json_line, write_jsonl_export

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)
VALID_PHOTO_LINE = '{"business_id": "b", "label": "food"}'

MALFORMED_LINES = [
    "",
    "null",
    "7",
    VALID_PHOTO_LINE[:-1],
    VALID_PHOTO_LINE + VALID_PHOTO_LINE,
    f"{VALID_PHOTO_LINE},{VALID_PHOTO_LINE}",
    f"{VALID_PHOTO_LINE} x",
    VALID_PHOTO_LINE + "}",
    f"[{VALID_PHOTO_LINE}]",
    VALID_PHOTO_LINE.replace('"', "'"),
    VALID_PHOTO_LINE.replace("}", ",}"),
    VALID_PHOTO_LINE.replace("}", ', "x": NaN}'),
    VALID_PHOTO_LINE.replace("}", ', "x": 01}'),
    VALID_PHOTO_LINE.replace("food", "fo\tod"),
]

VALIDATION_CASES = {
    "photo": {
        "malformed": [None, *MALFORMED_LINES],
        "missing_key": [
            "{}",
            VALID_PHOTO_LINE.replace("label", "LABEL"),
            '{"business_id": null}',
        ],
        "bad_value": [
            make_json_line("photo"),
            make_json_line("photo", business_id=["b"]),
            make_json_line("photo", business_id="b", label=1),
        ],
        "accepted": [
            f" \t{VALID_PHOTO_LINE}\r",
            make_json_line(
                "photo", business_id="b", photo_id=[1], LABEL=2, other={"a": []}
            ),
            VALID_PHOTO_LINE.replace("label", r"label"),
        ],
    },
    "business": {
        "bad_value": [
            make_json_line("business", business_id="b", **invalid_fields)
            for invalid_fields in (
                {"stars": "4"},
                {"stars": True},
                {"review_count": 1.0},
                {"review_count": 2**63},
                {"is_open": 2**31},
                {"attributes": "{}"},
                {"attributes": []},
            )
        ],
        "accepted": [
            make_json_line("business", business_id="b", **valid_fields)
            for valid_fields in (
                {"stars": 4, "latitude": 1e-30, "longitude": 10**30},
                {"review_count": -(2**63), "is_open": 2**31 - 1},
                {"attributes": {"a": {"b": None}, "c": 1}},
            )
        ],
    },
    "checkin": {
        "bad_value": [
            make_json_line("checkin", business_id="b", time=time)
            for time in ({"a": 1.5}, {"a": "1"}, {"a": None}, [1], "x")
        ],
        "accepted": [
            make_json_line("checkin", business_id="b", time=t)
            for t in ({}, {"a": 1}, None)
        ],
    },
}


@pytest.mark.parametrize("source", VALIDATION_CASES)
def test_decode_assigns_expected_validation_status(spark, source):
    cases = [
        (line, status)
        for status, lines in VALIDATION_CASES[source].items()
        for line in lines
    ]
    decoded_df = decode(
        create_small_dataframe(spark, cases, "line string, expected string"),
        SOURCES[source],
    )
    assert (
        collect_sorted_rows(
            decoded_df.filter("verdict != expected").select("line", "verdict")
        )
        == []
    )


def test_numbers_decode_to_the_nearest_double(spark):
    literals = [
        "40.0",
        "100.00",
        "0.000001",
        "-0.0",
        "41.123456789012345",
        "1E2",
        "0." + "3" * 50,
    ]
    template = make_json_line("business", business_id="b", stars="?")
    cases = [(template.replace('"?"', literal), float(literal)) for literal in literals]
    decoded_df = decode(
        create_small_dataframe(spark, cases, "line string, expected double"),
        SOURCES["business"],
    )
    assert decoded_df.filter(
        "verdict = 'accepted' AND stars = expected"
    ).count() == len(literals)


def test_nested_attributes_are_preserved_as_json_strings(spark):
    line = make_json_line(
        "business", business_id="b", attributes={"a": "x", "p": {"kerb": True}}
    )
    decoded_df = decode(
        create_small_dataframe(spark, [(line,)], "line string"), SOURCES["business"]
    )
    assert decoded_df.first().attributes == {"a": "x", "p": '{"kerb":true}'}


def test_json_export_round_trips(spark, awkward_dir, tmp_path):
    export = JsonExport(spark, write_jsonl_export(tmp_path, awkward_dir))
    for source in SOURCES.values():
        original_df = Tables(spark, awkward_dir)[source.table].select(*source.needed)
        assert collect_sorted_rows(export[source.table]) == collect_sorted_rows(
            original_df
        )


@pytest.mark.parametrize(
    "line", [*MALFORMED_LINES, '{"label": "food"}', '{"business_id": null}']
)
def test_invalid_line_fails_read_despite_column_pruning(spark, tmp_path, line):
    (tmp_path / "photo.json").write_text(
        f"{VALID_PHOTO_LINE}\n{line}\n{VALID_PHOTO_LINE}\n"
    )
    with pytest.raises(JOB_EXCEPTIONS, match="malformed line|without an id"):
        read_json_lines(spark, str(tmp_path / "photo.json"), SOURCES["photo"]).count()


@pytest.fixture
def csv_file(tmp_path):
    def write(text: str) -> str:
        (tmp_path / "input.csv").write_text(text)
        return str(tmp_path / "input.csv")

    return write


def test_read_pairs_maps_three_columns_by_position(spark, csv_file):
    pairs_df = csv_files.read_pairs(
        spark, csv_file('a, b.c,a\r\n007,"b,""1""",4\r\n u,,\r\n')
    )
    assert pairs_df.columns == ["user_id", "business_id", "true_star"]
    assert collect_sorted_rows(pairs_df) == [(" u", None, None), ("007", 'b,"1"', 4.0)]


def test_read_pairs_maps_two_columns_by_name(spark, csv_file):
    pairs_df = csv_files.read_pairs(spark, csv_file("business_id,user_id\nb,u\n"))
    assert collect_sorted_rows(pairs_df) == [("u", "b")]
    with pytest.raises(ValueError, match="user_id and business_id"):
        csv_files.read_pairs(spark, csv_file("User,Business\nu,b\n"))


@pytest.mark.parametrize("line", ["u,b,four", "u,b,NaN", "u,b", "u,b,4,x"])
def test_read_pairs_rejects_malformed_line(spark, csv_file, line):
    with pytest.raises(JOB_EXCEPTIONS):
        csv_files.read_pairs(
            spark, csv_file(f"user_id,business_id,stars\n{line}\n")
        ).collect()


def test_feature_cache_preserves_bigint_precision(spark, csv_file):
    path = csv_file(",id,n,x\n0,a,9007199254740993.0,0.1\n1,b,1.5e3,\n2,c,,-2\n")
    column_types = {"id": "string", "n": "bigint", "x": "double"}
    cache_df = csv_files.read_feature_cache(spark, path, column_types)
    assert collect_sorted_rows(cache_df) == [
        ("a", 2**53 + 1, 0.1),
        ("b", 1500, None),
        ("c", None, -2.0),
    ]


@pytest.mark.parametrize("value", ["many", "1.5", "1e30"])
def test_feature_cache_rejects_invalid_bigint(spark, csv_file, value):
    cache_df = csv_files.read_feature_cache(
        spark, csv_file(f",n\n0,{value}\n"), {"n": "bigint"}
    )
    with pytest.raises(JOB_EXCEPTIONS, match="not a number"):
        cache_df.collect()


def test_predictions_round_trip_through_csv_and_overwrite_previous_output(
    spark, tmp_path
):
    schema = "user_id string, business_id string, prediction double"
    rows = [
        (' a,"b" ', "\\", 1 / 3),
        ("", None, 5.0),
        ("", None, 5.0),
        ("#x\ny", "茶", 1.0),
    ]
    csv_files.write_predictions(
        create_small_dataframe(spark, [("old", "old", 2.0)], schema), str(tmp_path)
    )
    csv_files.write_predictions(
        create_small_dataframe(spark, rows, schema), str(tmp_path)
    )
    assert collect_sorted_rows(
        csv_files.read_predictions(spark, str(tmp_path))
    ) == sorted(rows, key=repr)
    headers = {part.read_text().splitlines()[0] for part in tmp_path.glob("*.csv")}
    assert headers == {"user_id,business_id,prediction"}


def test_spark_csv_reader_sees_only_latest_committed_predictions(spark, tmp_path):
    def write(row_count: int, prediction_expr: str) -> None:
        df = spark.range(0, row_count, 1, 3).selectExpr(
            "id user_id", "id business_id", prediction_expr
        )
        csv_files.write_predictions(df, str(tmp_path))

    def read_visible_rows() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.csv(str(tmp_path), header=True).select("prediction")
        )

    write(5, "1 prediction")
    write(4, "2 prediction")
    assert read_visible_rows() == [("2",)] * 4
    with pytest.raises(JOB_EXCEPTIONS):
        write(9, "1 / (id - 8) prediction")
    assert read_visible_rows() == [("2",)] * 4
    (tmp_path / "mine.csv").write_text("user_id,business_id,prediction\nu,b,5\n")
    write(0, "3 prediction")
    assert read_visible_rows() == [("5",)]
    assert csv_files.read_predictions(spark, str(tmp_path)).count() == 0
