"""Fuzz tests that compare Spark and pure-Python validation of corrupted synthetic feed lines."""

import json
import random

import pytest

from starcast.plans import ingestion, sql
from starcast.runtime import create_small_dataframe
from starcast.sources.json_lines import SOURCES, decode
from tests import samples
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

VALID_LINES = {
    "checkin": '{"business_id":"b\\n","time":{"a":10,"b":-2},"x":[1.5e3,true,null]}',
    "tip": '{"user_id":"u", "business_id":"", "text":"\\u00e9\\"", "likes":120}',
    "business": samples.make_json_line(
        "business",
        business_id="b",
        stars=4.5,
        is_open=2**31 - 1,
        latitude=-1,
        attributes={"k": {}},
    ),
}


def corrupt_line(rng: random.Random, line: str, alphabet: str) -> str:
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def get_reference_status(line: str, source: str) -> str:
    def is_integer(value, bits: int = 64) -> bool:
        return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)

    type_validators = {
        "string": lambda value: type(value) is str,
        "bigint": is_integer,
        "int": lambda value: is_integer(value, 32),
        "double": lambda value: type(value) in (int, float),
        "map<string,string>": lambda value: type(value) is dict,
        "map<string,bigint>": lambda v: type(v) is dict
        and all(map(is_integer, v.values())),
    }
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return "malformed"
    if type(record) is not dict:
        return "malformed"
    required_fields = SOURCES[source].needed
    id_fields = SOURCES[source].ids
    if not set(required_fields) <= set(record):
        return "missing_key"
    field_checks = (
        (
            name not in id_fields
            if record[name] is None
            else type_validators[data_type](record[name])
        )
        for name, data_type in required_fields.items()
    )
    return "accepted" if all(field_checks) else "bad_value"


@pytest.mark.parametrize("source", VALID_LINES)
def test_corrupt_json_status_matches_python_reference(spark, source):
    rng = random.Random(source)
    alphabet = "{}[]\"',:.\\/ \t\r\f\0-+019eEx "
    lines = [corrupt_line(rng, VALID_LINES[source], alphabet) for _ in range(8000)]
    cases = [(line, get_reference_status(line, source)) for line in lines]
    assert len({status for _, status in cases}) == 4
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


def test_corrupt_pair_file_ingestion_matches_sql_reference(spark, tmp_path):
    rng = random.Random(4)
    alphabet = '",,\r -.1e ٣'
    layouts = [("business_id,user_id", '"b,""1",u'), ('"a",b,c', 'u,"",-4.5\r')]
    rows = []
    for file_idx in range(200):
        header, line = rng.choice(layouts)
        lines = [corrupt_line(rng, header, alphabet) if file_idx % 2 else header]
        lines += [corrupt_line(rng, line, alphabet) for _ in range(25)]
        file_rows = samples.make_feed_rows(
            *(("pairs", 0, text) for text in lines), first_id=len(rows)
        )
        rows += [{**row, "file_name": str(file_idx)} for row in file_rows]
    data_dir = samples.write_tables(tmp_path, feed_lines=rows)
    expected = run_sql(sql.load_statements()["ingest_pair_files"], data_dir)
    assert_same_rows(ingestion.ingest_pair_files(spark, data_dir), expected)
