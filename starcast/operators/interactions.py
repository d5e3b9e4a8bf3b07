"""Join and aggregate reviews and tips by user-business pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit

from starcast.layout import PAIR_KEYS, TARGETS, VOTE_COLUMNS
from starcast.operators.joins import full_outer_join
from starcast.runtime import union_all

_RENAMED_VOTES = tuple(
    f"{vote.removesuffix('_review')} AS {vote}" for vote in VOTE_COLUMNS
)


def select_review_votes(reviews: DataFrame) -> DataFrame:
    """Select each review's pair keys and votes, filling null counts with 0."""
    return reviews.selectExpr(*PAIR_KEYS, *_RENAMED_VOTES).fillna(0, list(VOTE_COLUMNS))


def select_tip_likes(tips: DataFrame) -> DataFrame:
    """Select each tip's pair keys and likes, filling null counts with 0."""
    return tips.select(*PAIR_KEYS, "likes").fillna(0, ["likes"])


def interaction_table(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Return every review-tip combination per pair, with votes, likes and both text columns.

    A pair with only reviews or only tips keeps its rows, with nulls for the missing side.
    """
    return full_outer_join(
        reviews.selectExpr(*PAIR_KEYS, *_RENAMED_VOTES, "text AS review"),
        tips.selectExpr(*PAIR_KEYS, "text AS tip", "likes"),
        PAIR_KEYS,
    )


def select_targets(interactions: DataFrame) -> DataFrame:
    """Select each interaction's pair keys and four training targets, with 0 for null targets."""
    return interactions.select(*PAIR_KEYS, *TARGETS).fillna(0, list(TARGETS))


def interaction_targets(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Compute the targets of `interaction_table` without reading the text columns."""
    return select_targets(
        full_outer_join(select_review_votes(reviews), select_tip_likes(tips), PAIR_KEYS)
    )


def summarize_pairs(
    reviews: DataFrame, tips: DataFrame, variances: bool = False
) -> DataFrame:
    """Aggregate to one row per pair with `review_rows`, `tip_rows` and the mean of each target.

    The means and optional `<target>_variance` columns match those over the pair's rows in
    `interaction_targets`, but avoid the many-to-many join. Supports streaming input.
    """
    events = select_review_votes(reviews).unionByName(
        select_tip_likes(tips), allowMissingColumns=True
    )
    agg_exprs = [f"count({VOTE_COLUMNS[0]}) AS review_rows", "count(likes) AS tip_rows"]
    agg_exprs += [f"coalesce(avg({name}), 0D) AS {name}" for name in TARGETS]
    if variances:
        agg_exprs += [
            f"coalesce(var_pop({name}), 0D) AS {name}_variance" for name in TARGETS
        ]
    return events.groupBy(*PAIR_KEYS).agg(*map(expr, agg_exprs))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge `summarize_pairs` outputs by summing row counts and taking count-weighted means."""
    count_columns = {
        name: "review_rows" if name in VOTE_COLUMNS else "tip_rows" for name in TARGETS
    }
    agg_exprs = ["sum(review_rows) AS review_rows", "sum(tip_rows) AS tip_rows"] + [
        f"coalesce(try_divide(sum({name} * {count_col}), sum({count_col})), 0D) AS {name}"
        for name, count_col in count_columns.items()
    ]
    return union_all(summaries).groupBy(*PAIR_KEYS).agg(*map(expr, agg_exprs))


def rows_per_pair() -> Column:
    """Compute a pair's interaction row count from its `review_rows` and `tip_rows`."""
    return greatest("review_rows", lit(1)) * greatest("tip_rows", lit(1))
