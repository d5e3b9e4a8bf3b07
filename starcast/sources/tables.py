"""Input table schemas and a Parquet reader for a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starcast.layout import COMPLIMENT_COLUMNS
from starcast.sources import files

COLUMNS = {
    "businesses": {
        "business_id": "string",
        "stars": "double",
        "review_count": "bigint",
        "is_open": "int",
        "categories": "string",
        "state": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
        "attributes": "map<string,string>",
    },
    "checkins": {"business_id": "string", "time": "map<string,bigint>"},
    "photos": {"photo_id": "string", "business_id": "string", "label": "string"},
    "user_profiles": {
        "user_id": "string",
        "review_count": "bigint",
        "average_stars": "double",
        "friends": "string",
        "elite": "string",
        **dict.fromkeys(
            ("useful", "funny", "cool", "fans", *COMPLIMENT_COLUMNS), "bigint"
        ),
    },
    "reviews": {
        "review_id": "string",
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "useful": "bigint",
        "funny": "bigint",
        "cool": "bigint",
        "text": "string",
        "posted_at": "timestamp_ntz",
    },
    "tips": {
        "user_id": "string",
        "business_id": "string",
        "text": "string",
        "likes": "bigint",
        "posted_at": "timestamp_ntz",
    },
    "ratings": {
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "rated_at": "timestamp_ntz",
    },
    "score_requests": {
        "request_id": "bigint",
        "user_id": "string",
        "business_id": "string",
        "requested_at": "timestamp_ntz",
    },
    "feed_lines": {
        "line_id": "bigint",
        "source": "string",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "line": "string",
    },
    "tag_vectors": {
        "word": "string",
        "word_count": "bigint",
        "vector": "array<double>",
    },
    "interaction_net": {
        "layer_no": "bigint",
        "activation": "string",
        "bias": "array<double>",
        "weights": "array<array<double>>",
    },
    "rating_trees": {
        "tree_no": "bigint",
        "features": "array<string>",
        "borders": "array<double>",
        "leaves": "array<double>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def get_table_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return to_ddl(COLUMNS[table])


class Tables:
    """A reader for input tables, each stored as a file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_table_schema(table)).parquet(
            self._path(table)
        )

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint that changes whenever any of the given tables changes."""
        return files.fingerprint(self.spark, *map(self._path, tables))
