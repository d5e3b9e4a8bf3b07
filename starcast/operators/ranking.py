"""Top-k business recommendations and ranking quality metrics.

Recommendations are exact, although most candidates are pruned without being scored. The
interaction network dominates scoring cost. Assuming the best case for its four outputs gives an
upper bound on the score at about 1% of the cost. Candidates are scored in descending order of
that bound, stopping once none can enter the user's top k.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, rint

from starcast.layout import (
    BUSINESS_INPUTS,
    MAX_STARS,
    MIN_STARS,
    PAIR_KEYS,
    LOCATION_COLUMNS,
    USER_INPUTS,
)
from starcast.models.network import Network
from starcast.models.pair_grid import PairGrid
from starcast.models.symmetric_trees import SymmetricTrees
from starcast.operators.batches import to_matrix
from starcast.operators.joins import Dimension, attach, filter_by_dimension
from starcast.operators.ordered import top_n_per_group
from starcast.operators.scoring import Scorer
from starcast.operators.tiles import Tiling
from starcast.runtime import materialize, repartition_small_input

DEFAULT_TOP_K = 10

# Predictions are compared to nine decimal places; ties are broken by ascending business id.
_PRECISION = 1e9

# Candidates are scored in batches of increasing size, pruning against the top k between batches.
_MAX_WAVE = 128

# A tile's users are ranked in chunks, so only about this many upper bounds are in memory at once.
_HELD_CEILINGS = 2_000_000


def _prediction_order() -> list[Column]:
    return [rint(col("prediction") * _PRECISION).desc(), col("business_id")]


def compute_ndcg(
    ratings: DataFrame, scorer: Scorer, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute NDCG@k for each user who rated at least two businesses."""
    gains = materialize(ratings.groupBy(*PAIR_KEYS).agg(avg("true_star").alias("gain")))

    def compute_dcg(df: DataFrame, order: list[Column], alias: str) -> DataFrame:
        top_k = top_n_per_group(df, ["user_id"], order, k)
        return top_k.groupBy("user_id").agg(
            expr(f"sum(gain / log2(rank + 1)) AS {alias}")
        )

    scored = scorer.score(gains).select(*PAIR_KEYS, "gain", "prediction")
    return (
        gains.groupBy("user_id")
        .agg(F.count("*").alias("business_count"))
        .filter("business_count >= 2")
        .join(compute_dcg(scored, _prediction_order(), "achieved"), "user_id")
        .join(compute_dcg(gains, [desc("gain")], "ideal"), "user_id")
        .selectExpr("user_id", "business_count", "least(achieved / ideal, 1D) AS ndcg")
    )


def get_most_frequent_locations(visits: DataFrame) -> DataFrame:
    """Return each user's most frequent state and city, breaking ties in ascending order."""
    return (
        visits.groupBy("user_id", *LOCATION_COLUMNS)
        .count()
        .groupBy("user_id")
        .agg(expr("min(struct(-count AS rarity, state, city)) AS usual"))
        .select("user_id", "usual.state", "usual.city")
    )


def recommend(
    ratings: DataFrame,
    businesses: DataFrame,
    scorer: Scorer,
    count: int = DEFAULT_TOP_K,
    tile_users: int = 1024,
    tile_businesses: int = 32_768,
) -> DataFrame:
    """Recommend the top `count` open businesses each user has not rated in their most frequent city.

    Returns `user_id`, `rank`, `business_id` and `prediction`. The scorer must use a `Network`
    and `SymmetricTrees`. Tile sizes affect only performance: with more businesses per tile, a
    smaller fraction is scored, but each business takes about 5 KB of task memory.
    """
    with_location = businesses.dropna(subset=list(LOCATION_COLUMNS))
    business_locations = Dimension.stored(
        with_location.select("business_id", *LOCATION_COLUMNS), "business_id"
    )
    visits = attach(ratings.select(*PAIR_KEYS), business_locations).filter(
        "state IS NOT NULL"
    )
    user_locations = Dimension.computed(
        get_most_frequent_locations(visits), "user_id", *LOCATION_COLUMNS
    )
    open_businesses = with_location.filter("is_open = 1").select(
        "business_id", *LOCATION_COLUMNS
    )

    tiling = Tiling.of(
        user_locations.rows,
        open_businesses,
        LOCATION_COLUMNS,
        tile_users,
        tile_businesses,
    )
    users = tiling.place(
        attach(user_locations.rows, scorer.profiles.users), query_id="user_id"
    )
    rated_pairs = tiling.place(
        filter_by_dimension(visits, user_locations).distinct(), "user_id", "business_id"
    )
    candidates = attach(
        repartition_small_input(open_businesses), scorer.profiles.businesses
    )
    tile_results = tiling.search(
        users.unionByName(rated_pairs, allowMissingColumns=True),
        tiling.place(candidates, candidate_id="business_id"),
        partial(
            _top_candidates_in_tile,
            scorer.interaction_model,
            scorer.rating_model,
            count,
        ),
        "user_id string, business_id string, prediction double",
    )
    recommendations = top_n_per_group(
        tile_results, ["user_id"], _prediction_order(), count
    )
    return recommendations.select("user_id", "rank", "business_id", "prediction")


def _encode_sort_keys(
    scores: np.ndarray, candidate_idx: np.ndarray, offers: int
) -> np.ndarray:
    """Encode scores in place as integer-valued sort keys that order by prediction, then by id."""
    scores.clip(MIN_STARS, MAX_STARS, out=scores)
    scores *= _PRECISION
    np.rint(scores, out=scores)
    scores *= offers
    scores += offers - 1 - candidate_idx
    return scores


def _decode_candidate_index(sort_keys: np.ndarray, offers: int) -> np.ndarray:
    return offers - 1 - sort_keys.astype(np.int64) % offers


def _select_top_candidates(
    grid: PairGrid, users: slice, rated_indices: np.ndarray, count: int
) -> tuple:
    """Select the top `count` candidates for each user in a slice of the grid.

    Returns user indices, candidate indices and raw scores. The two rows of `rated_indices` hold
    the user and candidate indices of the pairs to exclude.
    """
    upper_bounds = grid.ceilings(users)
    num_candidates = upper_bounds.shape[1]
    bound_keys = _encode_sort_keys(
        upper_bounds, np.arange(num_candidates), num_candidates
    )
    rated_user_idx, candidate_idx = rated_indices[
        :, (users.start <= rated_indices[0]) & (rated_indices[0] < users.stop)
    ]
    bound_keys[rated_user_idx - users.start, candidate_idx] = -1
    bound_keys.sort()
    queue = bound_keys[:, ::-1]

    top_keys = np.full((len(queue), count), -1.0)
    top_scores = np.zeros((len(queue), count))
    start = 0
    while start < num_candidates:
        batch = queue[:, start : start + max(count, min(start // 2, _MAX_WAVE))]
        user_idx, col_idx = np.nonzero(batch > top_keys[:, -1:])
        if not len(user_idx):
            break
        candidate_idx = _decode_candidate_index(
            batch[user_idx, col_idx], num_candidates
        )
        sort_keys = np.full(batch.shape, -1.0)
        scores = np.zeros(batch.shape)
        scores[user_idx, col_idx] = grid.scores(users.start + user_idx, candidate_idx)
        sort_keys[user_idx, col_idx] = _encode_sort_keys(
            scores[user_idx, col_idx], candidate_idx, num_candidates
        )
        sort_keys = np.hstack([top_keys, sort_keys])
        scores = np.hstack([top_scores, scores])
        top_idx = np.argsort(-sort_keys)[:, :count]
        top_keys = np.take_along_axis(sort_keys, top_idx, 1)
        top_scores = np.take_along_axis(scores, top_idx, 1)
        start += batch.shape[1]

    user_idx, col_idx = np.nonzero(top_keys >= 0)
    return (
        users.start + user_idx,
        _decode_candidate_index(top_keys[user_idx, col_idx], num_candidates),
        top_scores[user_idx, col_idx],
    )


def _top_candidates_in_tile(
    network: Network,
    trees: SymmetricTrees,
    count: int,
    people: pa.Table,
    offers: pa.Table,
) -> tuple:
    """Return the top `count` candidates from `offers` for each user in a tile.

    Rows of `people` with a non-null `business_id` mark already-rated pairs to exclude.
    """
    is_user = people["business_id"].is_null()
    users, offers = people.filter(is_user), offers.sort_by("business_id")
    grid = PairGrid(
        network,
        trees,
        to_matrix(users["user_inputs"], len(USER_INPUTS)),
        to_matrix(offers["business_inputs"], len(BUSINESS_INPUTS)),
    )
    rated_pairs = people.filter(pc.is_in(people["business_id"], offers["business_id"]))
    rated_indices = np.stack(
        [
            pc.index_in(rated_pairs[key], table[key]).to_numpy()
            for key, table in zip(PAIR_KEYS, (users, offers))
        ]
    )
    chunk_size = max(_HELD_CEILINGS // len(offers), 1)
    chunk_results = [
        _select_top_candidates(
            grid, slice(start, start + chunk_size), rated_indices, count
        )
        for start in range(0, len(users), chunk_size)
    ]
    user_idx, candidate_idx, scores = map(np.concatenate, zip(*chunk_results))
    predictions = scores.clip(MIN_STARS, MAX_STARS)
    return (
        users["user_id"].take(user_idx),
        offers["business_id"].take(candidate_idx),
        predictions,
    )
