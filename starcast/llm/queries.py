"""Queries that run each corpus operator on a table in a data directory and summarise the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from starcast.llm.boilerplate import remove_boilerplate
from starcast.llm.decontamination import find_contamination
from starcast.llm.jaccard import jaccard_join
from starcast.llm.language import LanguageModel, identify_languages
from starcast.llm.license_templates import LICENSE_NAMES, TEMPLATES
from starcast.llm.licenses import scan_licenses
from starcast.llm.mixing import cyclic_weights, plan_mix
from starcast.llm.pii import Tagger, find_personal_data
from starcast.llm.pii_examples import (
    sample_corpus_examples,
    generate_synthetic_examples,
)
from starcast.llm.pii_patterns import PATTERN_KINDS
from starcast.llm.quality import QualityModel, score_quality
from starcast.llm.tables import read_table
from starcast.llm.warc import read_warc, write_warc
from starcast.runtime import resolve_output_folder, repartition_small_input

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _listed(values: Column | str) -> Column:
    """Join an array's distinct non-null strings into a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(values)), ",")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return the record metadata."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).drop("payload")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    return jaccard_join(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used per document in a corpus-sized mix of up to three epochs."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, top score and MIT/Apache/GPL mention positions."""
    template_ids = [TEMPLATES.index(template) for template in LICENSE_NAMES]
    name_matches = F.filter(
        "matches", lambda match: match["template"].isin(template_ids)
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "named", name_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("named").cast("bigint").alias("n_base"),
        array_min("named.start").alias("first_word"),
        array_max("named.start").alias("last_word"),
        _listed("named.label").alias("base_labels"),
        _listed("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched spans."""

    def format_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    docs = _read_documents(spark, data_dir)
    tagger = Tagger.fit(
        generate_synthetic_examples(spark).union(sample_corpus_examples(docs))
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    tagged = find_personal_data(docs, tagger).withColumn("sure", pattern_spans)
    return tagged.select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(sure, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans("sure"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir), col("source"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram benchmark overlap: words covered and items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        expr("bigint(size(array_distinct(array_compact(matches.item_id)))) AS n_items"),
        sha2(_listed("matches.item_id"), 256).alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
        expr("coalesce(array_max(matches.length), 0) AS longest_match"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior quality score and keep flag.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = _read_documents(spark, data_dir)
    model = QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, host=col("source"), path=col("lang"))
