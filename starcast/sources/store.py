"""Versioned outputs with atomic commits.

An output path contains version directories: `v000001`, `v000002` and so on. A writer populates
the next directory and then adds a commit marker, and readers use the latest committed version.
An interrupted job therefore leaves the previous version active. Rows are never updated in place
or deleted, so running queries keep their snapshot. Each output supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from starcast.runtime import union_all
from starcast.sources import files

COMMIT_MARKER = "_FINISHED.json"
LATEST_POINTER = "_LATEST"


@dataclass(frozen=True)
class Version:
    """A numbered snapshot of an output, with its commit metadata in `notes`."""

    number: int
    folder: str
    notes: dict


class Output:
    """An output path that resolves to its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, number: int) -> str:
        """Return the directory for a version number."""
        return f"{self.path}/v{number:06d}"

    def _listed_numbers(self) -> list[int]:
        names = files.names_in(self.spark, self.path)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))

    def _last_number(self) -> int:
        """Return the highest version, committed or not. The pointer avoids a directory listing."""
        number = files.read_hint(self.spark, f"{self.path}/{LATEST_POINTER}")
        if not number or not files.exists(self.spark, self.folder(number)):
            return max(self._listed_numbers(), default=0)
        while files.exists(self.spark, self.folder(number + 1)):
            number += 1
        return number

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        metadata = json.loads(
            files.read_text(self.spark, f"{self.folder(number)}/{COMMIT_MARKER}")
        )
        return Version(number, self.folder(number), metadata)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in range(self._last_number(), 0, -1):
            if files.exists(self.spark, f"{self.folder(number)}/{COMMIT_MARKER}"):
                return self.version(number)
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} is missing or was never finished")
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() is not None

    def note(self, name: str, default=None):
        """Return a metadata value from the latest committed version, or `default`."""
        version = self.latest()
        return version.notes.get(name, default) if version else default

    def is_made_from(self, fingerprint: str) -> bool:
        """Return whether the latest committed version has the given input fingerprint."""
        return self.note("made_from") == fingerprint

    @contextmanager
    def publish(self, **metadata) -> Iterator[Version]:
        """Yield the next version and commit it if the block exits without an error."""
        number = self._last_number() + 1
        version = Version(number, self.folder(number), metadata)
        yield version
        files.write_text(
            self.spark, f"{version.folder}/{COMMIT_MARKER}", json.dumps(version.notes)
        )
        files.write_hint(self.spark, f"{self.path}/{LATEST_POINTER}", number)

    def superseded(self) -> list[str]:
        """List older directories, committed or not, that the current version does not reference."""
        version = self.current()
        referenced = {
            *version.notes.get("parts", ()),
            *version.notes.get("changes", ()),
        }
        older = (number for number in self._listed_numbers() if number < version.number)
        return [self.folder(number) for number in older if number not in referenced]


class Table(Output):
    """A versioned Parquet table. Appends and upserts write only the incoming rows.

    Incoming rows must include every existing column. New columns are read as null in older rows.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = 16):
        super().__init__(spark, path)
        self.max_changes = max_changes

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (by default the current one) as a snapshot unaffected by later writes."""
        return self._rows((version or self.current()).notes)

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        with self.publish(schema=schema.jsonValue(), parts=[], changes=[]):
            pass

    def write(self, rows: DataFrame, **metadata) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        empty_state = {
            "schema": rows.schema.jsonValue(),
            "parts": [],
            "changes": [],
            "tiers": [],
        }
        return self._rows(self._add(rows, "parts", {**metadata, **empty_state}))

    def write_once(self, fingerprint: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of `build()` unless the stored input fingerprint already matches."""
        if self.is_made_from(fingerprint):
            return self.read()
        return self.write(build(), made_from=fingerprint)

    def append(self, rows: DataFrame, **metadata) -> None:
        """Append rows to an append-only table.

        Every `max_changes` appended parts in a tier are compacted into one part in the next tier,
        so the number of parts grows logarithmically with the number of appends.
        """
        version = self.latest()
        if version is None:
            self.write(rows, **metadata)
        elif version.notes["changes"]:
            raise ValueError(f"{self.path} is maintained by upserts")
        else:
            self._stack(rows, 0, {"tiers": [], **version.notes, **metadata})

    def _stack(self, rows: DataFrame, tier: int, state: dict) -> None:
        state = self._add(rows, "parts", {**state, "tiers": [*state["tiers"], tier]})
        if (tier_size := state["tiers"].count(tier)) >= max(self.max_changes, 2):
            merged = self._rows({**state, "parts": state["parts"][-tier_size:]})
            remaining = {name: state[name][:-tier_size] for name in ("parts", "tiers")}
            self._stack(merged, tier + 1, state | remaining)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **metadata) -> None:
        """Replace all existing rows for each key in `rows`, and insert rows with new keys.

        Every `max_changes` upserts are compacted into one to keep reads cheap. The full table is
        rewritten only once the change files reach 10% of the size of the base files.
        """
        version = self.latest()
        metadata["keys"] = list(keys)
        if version is None:
            self.write(rows, **metadata)
            return
        if version.notes.get("keys", metadata["keys"]) != metadata["keys"]:
            raise ValueError(
                f"{self.path} is keyed by {version.notes['keys']}, not {list(keys)}"
            )
        state = self._add(rows, "changes", {**version.notes, **metadata})
        if len(state["changes"]) >= self.max_changes:
            self._compact(state)

    def _compact(self, state: dict) -> None:
        base_bytes, change_bytes = (
            sum(
                files.folder_size(self.spark, self.folder(number))
                for number in state[file_group]
            )
            for file_group in ("parts", "changes")
        )
        if 10 * change_bytes >= base_bytes:
            self.write(self._rows(state), **state)
        else:
            self._add(
                self._rows({**state, "parts": []}), "changes", {**state, "changes": []}
            )

    def _add(self, rows: DataFrame, file_group: str, state: dict) -> dict:
        schema = StructType.fromJson(state["schema"])
        input_types = dict(rows.dtypes)
        if any(
            input_types.get(field.name) != field.dataType.simpleString()
            for field in schema
        ):
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {input_types}"
            )
        new_fields = [field for field in rows.schema if field.name not in schema.names]
        with self.publish(**state) as version:
            self._save(rows, version.folder)
            version.notes["schema"] = StructType([*schema, *new_fields]).jsonValue()
            version.notes[file_group] = [*state[file_group], version.number]
        return version.notes

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _rows(self, state: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        base = reader.parquet(*map(self.folder, state["parts"]))
        if not state["changes"]:
            return base
        changes = union_all(
            reader.parquet(self.folder(number)).withColumn("_version", lit(number))
            for number in state["changes"]
        )
        latest = changes.groupBy(*state["keys"]).agg(
            F.max("_version").alias("_version")
        )
        join_cond = [expr(f"old.`{key}` <=> new.`{key}`") for key in state["keys"]]
        join_cond.append(expr("old._version < new._version"))
        rows = base.withColumn("_version", lit(0)).union(changes)
        return (
            rows.alias("old")
            .join(latest.alias("new"), join_cond, "left_anti")
            .drop("_version")
        )
