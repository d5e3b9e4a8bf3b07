"""Data quality monitoring jobs for source tables and model features."""

from pyspark.sql import DataFrame, SparkSession

from starcast.layout import PAIR_KEYS
from starcast.operators import audits, statistics
from starcast.operators.features import user_features
from starcast.operators.pairs import select_labelled
from starcast.operators.tags import estimate_audience
from starcast.plans.assets import load_business_features, with_pretrained_inputs
from starcast.sources.tables import Tables

AUDITED_TABLES = ("checkins", "photos", "reviews", "tips", "ratings", "score_requests")


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's orphan keys (IDs with no profile) and rows for its most frequent key."""
    tables = Tables(spark, data_dir)
    profiles = {"business_id": tables["businesses"], "user_id": tables["user_profiles"]}
    return audits.audit_keys({name: tables[name] for name in AUDITED_TABLES}, profiles)


def pair_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join fan-out in the interaction data from pairs with multiple reviews and tips."""
    tables = Tables(spark, data_dir)
    return audits.audit_fanout(tables["reviews"], tables["tips"])


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 85 rating features: missing values, range, dispersion and label correlation."""
    tables = Tables(spark, data_dir)
    return statistics.compute_input_stats(
        with_pretrained_inputs(tables, select_labelled(tables["ratings"]))
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each rating feature for binning and outlier detection."""
    tables = Tables(spark, data_dir)
    return statistics.estimate_input_percentiles(
        with_pretrained_inputs(tables, select_labelled(tables["ratings"]))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between labelled pairs and scoring requests."""
    tables = Tables(spark, data_dir)
    return statistics.compute_drift(
        select_labelled(tables["ratings"]),
        tables["score_requests"],
        load_business_features(tables),
        user_features(tables["user_profiles"]),
    )


def category_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per tag to identify tags with enough training data."""
    tables = Tables(spark, data_dir)
    interactions = (
        tables["reviews"].select(*PAIR_KEYS).union(tables["tips"].select(*PAIR_KEYS))
    )
    return estimate_audience(interactions, tables["businesses"])
