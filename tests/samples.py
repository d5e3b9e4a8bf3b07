"""Builders for small test tables. All IDs, text and corrupt lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starcast.layout import COMPLIMENT_COLUMNS, EMBEDDING_SIZE, RATING_INPUTS
from starcast.sources.json_lines import SOURCES
from starcast.sources.tables import COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "map<string,bigint>": pa.map_(pa.string(), pa.int64()),
}

SAMPLE_WORDS = (
    "HotDogs",
    "Bars",
    "bars",
    "",
    "Caf\u00e9",
    "\tTea",
    "\u8336",
    "Gyms",
    "Unused",
)

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 0)


def make_timestamp(minutes: int) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the input table's schema. Missing fields are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in COLUMNS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Unless provided, model tables are random and the rest are empty."""
    tables = {**make_model_tables(), **tables}
    for table in COLUMNS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def write_jsonl_export(output_dir: Path, data_dir: str) -> str:
    """Export the six source tables in a data directory as JSON Lines files."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES.values():
        rows = read_rows(data_dir, source.table)
        lines = (
            json.dumps(row, default=str, ensure_ascii=False) + "\n" for row in rows
        )
        (output_dir / source.file_name).write_text("".join(lines), encoding="utf-8")
    return str(output_dir)


def write_pair_file(path: Path, data_dir: str, table: str, *extra_columns: str) -> str:
    pairs_pdf = pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()
    pairs_pdf[["user_id", "business_id", *extra_columns]].to_csv(path, index=False)
    return str(path)


def make_json_line(source: str, **values) -> str:
    """Build a well-formed JSON line for a source. Omitted required keys default to null."""
    return json.dumps({**dict.fromkeys(SOURCES[source].needed), **values}, default=str)


def make_feed_rows(
    *lines: tuple[str, int, str | None], first_id: int = 1
) -> list[dict]:
    """Build feed rows from (source, export minute, text) tuples given in arrival order."""
    return [
        dict(
            line_id=line_id,
            source=source,
            file_name="f",
            exported_at=make_timestamp(minute),
            line=line,
        )
        for line_id, (source, minute, line) in enumerate(lines, start=first_id)
    ]


def make_model_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(1)
    vectors = [
        dict(
            word=word,
            word_count=3 + 7 * index,
            vector=rng.normal(0, 300, EMBEDDING_SIZE),
        )
        for index, word in enumerate(SAMPLE_WORDS)
    ]
    layers = [
        dict(
            layer_no=layer_no,
            activation=activation,
            bias=rng.normal(size=shape[0]),
            weights=rng.normal(0, 0.1, shape).tolist(),
        )
        for layer_no, activation, shape in ((2, "linear", (4, 8)), (1, "relu", (8, 81)))
    ]
    trees = [
        dict(
            tree_no=tree_no,
            features=[
                RATING_INPUTS[tree_no % 4],
                *rng.choice(RATING_INPUTS, 5).tolist(),
            ],
            borders=rng.choice([-0.5, 0.01, 0.5, 2.75], 6),
            leaves=rng.normal(3 if tree_no == 1 else 0, 0.35, 64),
        )
        for tree_no in range(20, 0, -1)
    ]
    return {"tag_vectors": vectors, "interaction_net": layers, "rating_trees": trees}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, ties, unusual text, and a hot key in a third of rows."""
    rng = random.Random(7)
    business_ids = ["hot", "", "B,1", 'b"2', " b3", "\U0001f600", "\uff5e"]
    business_ids += [f"b{i}" for i in range(28)]
    user_ids = ["hot", "", "u,1", "U1", *(f"u{i}" for i in range(20))]

    def pick_or_null(*choices):
        return rng.choice(choices) if rng.random() > 0.12 else None

    def pick_skewed_id(ids: list[str]) -> str:
        return "hot" if rng.random() < 1 / 3 else rng.choice(ids)

    def make_id_pair() -> dict:
        return dict(
            user_id=pick_skewed_id(user_ids), business_id=pick_skewed_id(business_ids)
        )

    def pick_timestamp() -> datetime:
        return make_timestamp(30 * rng.randrange(8))

    def make_business(business_id: str) -> dict:
        tags = rng.choices(
            (*SAMPLE_WORDS[:-1], " Hot Dogs", f"Only {business_id}"),
            k=rng.randrange(1, 6),
        )
        return dict(
            business_id=business_id,
            stars=pick_or_null(1.0, 3.5, 5.0),
            review_count=pick_or_null(0, 3, 9000),
            is_open=pick_or_null(1, 1, 1, 0),
            categories=pick_or_null(
                ",".join(tags), ", ".join(tags), "Bars,Gyms", "Gyms, Bars", "Nowhere"
            ),
            state=pick_or_null("A", "A", "A", "a"),
            city=pick_or_null("Town", "Town", "Town", "Town ", ""),
            latitude=pick_or_null(0.0, 41.123456789012345),
            longitude=pick_or_null(-70.5, 1e-9),
            attributes=pick_or_null({}, {"Parking": '{"kerb": true}'}),
        )

    def make_checkin(business_id: str) -> dict:
        slot_counts = pick_or_null(
            {}, {"Mon-1": 3, "Tue-2": 4}, {"Mon-1": None, "Fri-9": 5}, {"Sat-0": 1}
        )
        return dict(business_id=business_id, time=slot_counts)

    def make_photo(index: int) -> dict:
        label = pick_or_null("food", "menu", "drink", "Food", " food", "", "other")
        return dict(
            photo_id=f"p{index}", business_id=pick_skewed_id(business_ids), label=label
        )

    def make_user(user_id: str) -> dict:
        count_columns = (
            "review_count",
            "useful",
            "funny",
            "cool",
            "fans",
            *COMPLIMENT_COLUMNS,
        )
        return dict(
            user_id=user_id,
            average_stars=pick_or_null(1.0, 3.27, 5.0),
            friends=pick_or_null("None", "none", "", "a, b,b, ", " ,\t,\U0001f600"),
            elite=pick_or_null("None", "2016, 2017"),
            **{column: pick_or_null(0, 1, 12) for column in count_columns},
        )

    def pick_text() -> str | None:
        return pick_or_null(
            "", 'She said "no",\r\nthen \\left\u2028 \U0001f600', "x" * 3000
        )

    def make_review(index: int) -> dict:
        votes = {
            vote: pick_or_null(-1, 0, 2, 7) for vote in ("useful", "funny", "cool")
        }
        fields = dict(
            stars=pick_or_null(1.0, 3.0, 3.5, 5.0),
            text=pick_text(),
            posted_at=pick_timestamp(),
        )
        return dict(review_id=f"r{index}", **make_id_pair(), **votes, **fields)

    def make_tip() -> dict:
        return dict(
            **make_id_pair(),
            text=pick_text(),
            likes=pick_or_null(0, 1, 4),
            posted_at=pick_timestamp(),
        )

    def make_rating() -> dict:
        rated_at = pick_timestamp() - timedelta(days=rng.choice((0, 0, 20, 400)))
        return dict(
            **make_id_pair(), stars=pick_or_null(1.0, 2.5, 4.0, 5.0), rated_at=rated_at
        )

    def make_request(request_id: int) -> dict:
        ids = {column: pick_or_null(value) for column, value in make_id_pair().items()}
        return dict(request_id=request_id, **ids, requested_at=pick_timestamp())

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    feed_records = [
        *(("business", make_business(pick_skewed_id(business_ids))) for _ in range(25)),
        *(("checkin", make_checkin(pick_skewed_id(business_ids))) for _ in range(15)),
        *(("photo", make_photo(i)) for i in range(100, 115)),
        ("photo", dict(business_id="brand new", label="inside")),
        *(("user", make_user(pick_skewed_id(user_ids))) for _ in range(25)),
        *(("review", make_review(i)) for i in range(200, 215)),
        *(("tip", make_tip()) for _ in range(15)),
    ]
    lines = []
    for source, record in with_duplicates(feed_records):
        line = json.dumps(record, default=str)
        corrupt_lines = (
            line[:-3],
            line + line,
            f"[{line}]",
            line.upper(),
            line.replace("_id", "_ID"),
            "",
        )
        lines.append(
            (
                source,
                30 * rng.randrange(8),
                pick_or_null(*[line] * 30, f" {line}\r", *corrupt_lines),
            )
        )

    pair_files = {
        "plain.csv": [
            "user_id,business_id",
            "hot,hot",
            "hot,hot",
            '"u,1","b""2"',
            ", b3",
            "u1",
        ],
        "/\u00e9=%": [
            None,
            "\r",
            "business_id,user_id\r",
            "b1,u1\r",
            '"",u2',
            '"b1,u1',
            'b"1,u',
        ],
        "labelled.csv": [
            "a, b,",
            "u1,b1,4",
            "u1,b2,-1.50",
            "u2,b1,",
            "u,b,four",
            "u,b,1.",
            "u,b",
        ],
        "unusable.csv": ["User,Business", "u1,b1"],
        "header only.csv": ["user_id,business_id"],
    }
    feed_lines = make_feed_rows(*lines)
    for file_name, file_lines in pair_files.items():
        rows = make_feed_rows(
            *(("pairs", 0, line) for line in file_lines), first_id=len(feed_lines) + 1
        )
        feed_lines += [{**row, "file_name": file_name} for row in rows]
    rng.shuffle(feed_lines)

    return {
        "businesses": [make_business(business_id) for business_id in business_ids[:-5]],
        "checkins": [make_checkin(business_id) for business_id in business_ids[4:-2]],
        "photos": with_duplicates([make_photo(i) for i in range(50)]),
        "user_profiles": [make_user(user_id) for user_id in user_ids[:-4]],
        "reviews": with_duplicates([make_review(i) for i in range(120)]),
        "tips": with_duplicates([make_tip() for _ in range(60)]),
        "ratings": with_duplicates([make_rating() for _ in range(200)]),
        "score_requests": [make_request(i) for i in range(-3, 90)],
        "feed_lines": feed_lines,
    }
