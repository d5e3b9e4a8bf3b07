"""Join user and business features to user-business pairs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, zip_with

from starcast.functions.vectors import literal_vector, fill_missing, pack_vector
from starcast.layout import (
    BUSINESS_INPUTS,
    BUSINESS_NUMERIC_COLUMNS,
    CATEGORY_INPUTS,
    EMBEDDING_SIZE,
    PAIR_KEYS,
    PROFILE_VECTOR_SIZES,
    RATING_VECTOR_SIZES,
    TARGETS,
    USER_INPUTS,
    USER_NUMERIC_COLUMNS,
    category_columns,
)
from starcast.operators.batches import compacted
from starcast.operators.joins import Dimension, attach
from starcast.runtime import (
    materialize_shuffles,
    repartition_small_input,
    run_concurrently,
    union_all,
)

_VECTOR_INPUT_NAMES = dict(
    zip(RATING_VECTOR_SIZES, (TARGETS, BUSINESS_INPUTS, USER_INPUTS))
)
_INPUT_POSITIONS = {
    name: (vector, index)
    for vector, names in _VECTOR_INPUT_NAMES.items()
    for index, name in enumerate(names)
}


def select_labelled(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select labelled ratings, renaming `stars` to `true_star` as businesses also have `stars`."""
    return ratings.filter("stars IS NOT NULL").selectExpr(
        *PAIR_KEYS, *extra_columns, "stars AS true_star"
    )


def build_business_vectors(
    businesses: DataFrame, size: int = EMBEDDING_SIZE
) -> Dimension:
    """Pack each business's features and flat or nested embedding into `business_inputs`."""
    if "category_vector" in businesses.columns:
        vector = concat(pack_vector(BUSINESS_NUMERIC_COLUMNS), "category_vector")
    else:
        vector = pack_vector((*BUSINESS_NUMERIC_COLUMNS, *category_columns(size)))
    vectors_df = businesses.select("business_id", vector.alias("business_inputs"))
    widths = {"business_inputs": len(BUSINESS_NUMERIC_COLUMNS) + size}
    return Dimension.stored(vectors_df, "business_id", widths=widths)


def build_user_vectors(
    users: DataFrame, keys: Sequence[str] = ("user_id",)
) -> Dimension:
    """Pack user features into one `user_inputs` vector per key."""
    vectors_df = users.select(
        *keys, pack_vector(USER_NUMERIC_COLUMNS).alias("user_inputs")
    )
    return Dimension.stored(vectors_df, *keys, widths=PROFILE_VECTOR_SIZES)


@dataclass(frozen=True)
class Profiles:
    """The business and user feature tables, ready to be joined to pairs."""

    businesses: Dimension
    users: Dimension

    @classmethod
    def of(cls, businesses: DataFrame, users: DataFrame) -> "Profiles":
        """Build and size both dimensions from businesses with embeddings and user features."""
        builders = (
            lambda: build_business_vectors(businesses),
            lambda: build_user_vectors(users),
        )
        return cls(*run_concurrently(users.sparkSession, *builders))

    @property
    def are_small(self) -> bool:
        """Whether both tables are broadcast, so that `attach` needs no shuffle by key."""
        return self.users.is_small and self.businesses.is_small

    def compact(self) -> "Profiles":
        """Return a copy with `compacted` vectors, for computations that already use float32."""
        dimensions = (
            replace(dim, rows=dim.rows.withColumn(name, compacted(name, width)))
            for dim, (name, width) in zip(
                (self.businesses, self.users), PROFILE_VECTOR_SIZES.items()
            )
        )
        return Profiles(*dimensions)

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add `business_inputs` and `user_inputs`; a vector is null for an unknown or null id.

        Users are joined first, so that the much wider business vectors are never shuffled
        along with the pairs.
        """
        if self.are_small:
            pairs = repartition_small_input(pairs)
        return attach(pairs, self.users, self.businesses).select(
            *pairs.columns, *PROFILE_VECTOR_SIZES
        )

    def attach_all(self, *tables: DataFrame) -> list[DataFrame]:
        """Apply `attach` to several tables, shuffling large profile tables only once.

        Copies of a pair from different tables are co-located in the shuffle and compress well.
        Columns of the same name must have the same type.
        """
        if self.are_small or len(tables) < 2:
            return [self.attach(pairs) for pairs in tables]
        tagged = (
            pairs.withColumn("_table", lit(index)) for index, pairs in enumerate(tables)
        )
        joined = materialize_shuffles(self.attach(union_all(tagged)))
        return [
            joined.filter(col("_table") == index).select(
                *pairs.columns, *PROFILE_VECTOR_SIZES
            )
            for index, pairs in enumerate(tables)
        ]

    def attach_filled(
        self,
        pairs: DataFrame,
        mean: np.ndarray | float = 0.0,
        std: np.ndarray | float = 1.0,
    ) -> DataFrame:
        """Like `attach`, but fill missing inputs with 0, then standardize as `(x - mean) / std`.

        Scaling is computed once per profile rather than once per pair.
        """
        size = sum(PROFILE_VECTOR_SIZES.values())
        split_indices = [len(BUSINESS_INPUTS)]
        means, stds = (
            np.split(np.broadcast_to(v, size), split_indices) for v in (mean, std)
        )
        dimensions, fallback_columns = [], {}
        for dim, name, vector_mean, vector_std in zip(
            (self.businesses, self.users), PROFILE_VECTOR_SIZES, means, stds
        ):
            filled = fill_missing(name, len(vector_mean))
            centred = zip_with(filled, literal_vector(vector_mean), lambda x, m: x - m)
            scaled = zip_with(centred, literal_vector(vector_std), lambda x, s: x / s)
            dimensions.append(replace(dim, rows=dim.rows.withColumn(name, scaled)))
            fallback_columns[name] = coalesce(
                name, literal_vector((0 - vector_mean) / vector_std)
            )
        return Profiles(*dimensions).attach(pairs).withColumns(fallback_columns)


def assemble_inputs(
    names: Sequence[str], overrides: Mapping[str, str] | None = None
) -> Column:
    """Assemble the named inputs into one vector by slicing the pairs' input vectors.

    Missing values stay null. An input listed in `overrides` is read from the given column instead.
    """
    segments: list[tuple[str, int, int]] = []
    for name in names:
        if name in (overrides or {}):
            source, index = f"array(double(`{overrides[name]}`))", 0
        elif name.startswith("category_"):
            source, index = "business_inputs", len(BUSINESS_NUMERIC_COLUMNS) + int(
                name.split("_")[1]
            )
        else:
            source, index = _INPUT_POSITIONS[name]
        start = (
            segments.pop()[1]
            if segments and segments[-1][::2] == (source, index)
            else index
        )
        segments.append((source, start, index + 1))
    slice_exprs = (
        f"""coalesce(slice({source}, {start + 1}, {end - start}),
                     array_repeat(double(NULL), {end - start}))"""
        for source, start, end in segments
    )
    return expr(f"concat({', '.join(slice_exprs)})")


def input_columns(vector_columns: Sequence[str], nested: bool = False) -> list[str]:
    """Return SQL expressions that unpack the vectors into one column per input, in model order.

    With `nested`, the category embedding is kept as a single `category_vector` array.
    """
    select_exprs = []
    for name, (vector, index) in _INPUT_POSITIONS.items():
        if vector not in vector_columns:
            continue
        if not nested or name not in CATEGORY_INPUTS:
            select_exprs.append(f"get({vector}, {index}) AS `{name}`")
        elif name == CATEGORY_INPUTS[0]:
            select_exprs.append(
                f"slice({vector}, {index + 1}, {EMBEDDING_SIZE}) AS category_vector"
            )
    return select_exprs


def expand_inputs(pairs: DataFrame, nested: bool = False) -> DataFrame:
    """Replace the input vectors in `pairs` with their `input_columns`."""
    passthrough_columns = [
        f"`{name}`" for name in pairs.columns if name not in RATING_VECTOR_SIZES
    ]
    return pairs.selectExpr(*passthrough_columns, *input_columns(pairs.columns, nested))
