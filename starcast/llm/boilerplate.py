"""Remove boilerplate lines shared by many sites, using only DataFrame functions.

A line's site frequency is the number of distinct sites that contain it. It is estimated with one
HyperLogLog sketch per line hash, merged map-side before the shuffle. Exact distinct counts are
computed only for lines whose estimate is too close to the threshold to be reliable.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from starcast.operators.joins import Dimension, attach, filter_by_dimension
from starcast.runtime import materialize, stored

_WHITESPACE = " \t\r\f\v"
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateSettings:
    """Lines on at least `min_sites` sites are boilerplate. Sketches have 2^`sketch_bits` registers.

    With `keep_first`, the document with the smallest id keeps the line. This preserves one copy
    of a text mirrored on many sites instead of removing it entirely.
    """

    min_sites: int = 10
    sketch_bits: int = 10
    keep_first: bool = False

    @property
    def margin(self) -> float:
        """Distance from the threshold within which an estimate is verified by an exact count."""
        return 1 + self.min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(
            2**self.sketch_bits
        )


def _row_key() -> list[Column]:
    """Return a composite hash key that distinguishes rows even with null or duplicate ids."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def extract_line_occurrences(docs: DataFrame, site: Column) -> DataFrame:
    """Return the row key, hashed `site`, `position` and trimmed-text hash per non-blank line."""
    rows = docs.select("doc_id", *_row_key(), site.cast("string").alias("site"), "text")
    lines = rows.select("*", posexplode(split("text", "\n")).alias("position", "line"))
    trimmed = btrim("line", lit(_WHITESPACE))
    hashes = {
        "site": when(isnotnull("site"), xxhash64("site")),
        "line": xxhash64(trimmed),
    }
    return lines.filter(trimmed != "").withColumns(hashes).drop("text")


def find_boilerplate_lines(
    occurrences: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Return each boilerplate `line` with its `sites` count, `is_exact` flag and `first_doc`."""
    sketch = hll_sketch_agg("site", settings.sketch_bits)
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(sketch).alias("sites"), F.min("doc_id").alias("first_doc")
    )
    candidates = materialize(
        estimates.filter(col("sites") >= settings.min_sites - settings.margin)
    )
    is_borderline = col("sites") <= settings.min_sites + settings.margin
    borderline_lines = Dimension.stored(
        candidates.filter(is_borderline).select("line"), "line"
    )
    exact_counts = (
        filter_by_dimension(
            occurrences.select("line", "site", "doc_id"), borderline_lines
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"), F.min("doc_id").alias("first_doc"))
        .filter(col("sites") >= settings.min_sites)
    )
    approx_counts = candidates.filter(~is_borderline).withColumn("is_exact", lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))


def remove_boilerplate(
    docs: DataFrame, site: Column, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Remove boilerplate lines from `text`, keeping all rows and adding `n_lines` and `n_removed`.

    Lines are split on line feeds and compared after trimming whitespace; blank lines are kept.
    A null text stays null with zero lines, and a text with all lines removed becomes empty. Rows
    with a null site are cleaned but do not count towards site frequency. Duplicate rows are treated
    identically, and null ids sort last. Existing `n_lines` and `n_removed` columns are overwritten.
    """
    occurrences = stored(extract_line_occurrences(docs, site))
    boilerplate = find_boilerplate_lines(occurrences, settings).drop("is_exact")
    to_remove = attach(
        occurrences.drop("site"), Dimension.computed(boilerplate, "line")
    )
    to_remove = to_remove.filter("sites IS NOT NULL")
    if settings.keep_first:
        to_remove = to_remove.filter("doc_id IS DISTINCT FROM first_doc")
    removals = to_remove.groupBy("id_hash", "text_hash").agg(
        collect_set("position").alias("cuts")
    )

    rows = docs.select(struct("*").alias("row"), *_row_key())
    rows = attach(rows, Dimension.computed(removals, "id_hash", "text_hash"))
    rows = rows.withColumn("lines", split("row.text", "\n"))
    retained_sql = "transform(array_except(sequence(0, size(lines) - 1), cuts), line -> lines[line])"
    cleaned = (
        col("row")
        .withField(
            "text",
            expr(f"if(cuts IS NULL, row.text, array_join({retained_sql}, '\\n'))"),
        )
        .withField("n_lines", expr("coalesce(array_size(lines), 0L)"))
        .withField("n_removed", expr("coalesce(array_size(cuts), 0L)"))
    )
    return rows.select(cleaned.alias("row")).select("row.*")
