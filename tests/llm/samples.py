"""Small test corpora and shared test helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.llm.tables import SCHEMAS
from starcast.runtime import create_small_dataframe

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "found",
        "size",
        "draw",
        "line",
        "lines",
        "site",
        "position",
        "cuts",
        "id",
    ),
    *(
        "matches",
        "label",
        "score",
        "host",
        "path",
        "digest",
        "payload",
        "place",
        "shard",
        "pos",
    ),
    *(
        "count",
        "epochs",
        "cutoff",
        "target",
        "weight",
        "leads",
        "spans",
        "tree",
        "_slot",
        "a.b",
    ),
)


def random_text(seed, num_words: int = 60) -> str:
    """Generate random lowercase words. Texts with different seeds share almost no words."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 12))) for _ in range(num_words)
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into words with a regex, as a reference implementation of the tokenizer."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "?!... ---",
    "x",
    "nul\x00byte and no-break space",
    "Ünïcödé İstanbul 日本語のテキスト 🙂🙂 ǅ",
    "w" * 70_000,
    random_text("one long line", 30_000),
    "\n".join(random_text(f"line {i}", 5) for i in range(3000)),
]


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from texts (ids start at 0) or (id, text, lang, source) tuples."""

    def fill_defaults(index: int, row) -> tuple:
        values = row if isinstance(row, tuple) else (index, row)
        return (
            *values,
            *("en", "web")[len(values) - 2 :],
            values[1] and len(values[1]) or 0,
        )

    records = [fill_defaults(index, row) for index, row in enumerate(rows)]
    return create_small_dataframe(spark, records, SCHEMAS["documents"])


def edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, and nulls in every column."""
    duplicate_row = (100, random_text("repeated"), "en", "web")
    null_rows = [
        (None, random_text("no id"), "en", "web"),
        (101, random_text("bare"), None, None),
        (None,) * 4,
    ]
    return [
        *((i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[duplicate_row] * 2,
        *null_rows,
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a literal column for each name in CONFLICTING_COLUMNS."""
    return rows.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, edge_case_rows()))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def collect_sorted_ids(df: DataFrame) -> list:
    """Collect doc_id values, including duplicates, in a deterministic order."""
    return sorted((row[0] for row in df.select("doc_id").collect()), key=repr)


def write_data_folder(data_dir, **tables: DataFrame) -> str:
    """Write each table as Parquet under data_dir and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(
    spark: SparkSession, query: str, data_dir: str, *table_names: str
) -> pa.Table:
    """Run a DuckDB query against the named Parquet tables in data_dir."""
    with duckdb.connect() as connection:
        for name in table_names:
            uris = spark.read.parquet(f"{data_dir}/{name}.parquet").inputFiles()
            paths = [uri.removeprefix("file://") for uri in uris]
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet({paths})")
        return pa.table(connection.sql(query))
