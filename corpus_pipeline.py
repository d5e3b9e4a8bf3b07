"""Five-stage pipeline that turns raw documents into a training mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its
output is written as Parquet to the shared directory and read back as the next stage's `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from starcast.llm.boilerplate import BoilerplateSettings, remove_boilerplate
from starcast.llm.decontamination import remove_contaminated
from starcast.llm.jaccard import drop_near_duplicates
from starcast.llm.language import LanguageModel, filter_by_language
from starcast.llm.mixing import cyclic_weights, plan_mix
from starcast.llm.queries import SOURCE_WEIGHTS
from starcast.llm.tables import read_table
from starcast.runtime import repartition_small_input, stored


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely than not in one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. A null `lang` does not exclude a
    document, but if every `lang` is null there are no known languages and all rows are dropped.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more sources, keeping each only in its first document.

    Modified documents get an updated `n_chars` and are dropped if they become blank. Documents
    with no lines removed, including null and empty ones, pass through unchanged.
    """
    rows = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    cleaned = remove_boilerplate(
        rows, col("source"), BoilerplateSettings(keep_first=True)
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    filtered = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, and all rows with a null id."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keep null and empty texts."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and `epoch`. Documents without words are excluded."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).sample()


STAGES = [
    ("language_id", identified_language),
    ("line_dedup", without_boilerplate),
    ("ngram_jaccard_join", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_passages),
    ("source_mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces an empty mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, repartition_small_input(docs), sf_dir))
    return docs
