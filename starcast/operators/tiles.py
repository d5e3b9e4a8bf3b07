"""Best-match search within groups, partitioned into tiles so no task holds a whole large group."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.operators.joins import Dimension, attach, count_rows_per_side, total_bytes
from starcast.runtime import materialize, shuffle_partition_count

_TILES_PER_TASK = 4
_MAX_WAVES = 4


@dataclass(frozen=True)
class Tiling:
    """Query and candidate slice counts per group. A tile pairs one slice from each side."""

    slices: Dimension
    tile_count: int

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        keys: Sequence[str],
        queries_per_tile: int,
        candidates_per_tile: int,
    ) -> "Tiling":
        """Plan tiles of roughly the given size for groups that have both queries and candidates."""
        slices = materialize(
            count_rows_per_side(queries, candidates, keys)
            .where("left_rows > 0 AND right_rows > 0")
            .selectExpr(
                *keys,
                f"ceil(left_rows / {queries_per_tile}) AS _query_slices",
                f"ceil(right_rows / {candidates_per_tile}) AS _candidate_slices",
            )
        )
        total_tiles = expr("coalesce(sum(_query_slices * _candidate_slices), 0)")
        size_bytes, tile_count = slices.agg(total_bytes(slices), total_tiles).first()
        return cls(Dimension(slices, tuple(keys), size_bytes), tile_count)

    def place(
        self,
        rows: DataFrame,
        query_id: str | None = None,
        candidate_id: str | None = None,
    ) -> DataFrame:
        """Hash rows to a slice by each side's ID column, or replicate to all slices if omitted."""
        tiled = attach(rows, self.slices).where("_query_slices IS NOT NULL")
        for side, id_column in (("query", query_id), ("candidate", candidate_id)):
            num_slices = f"_{side}_slices"
            hash_slice = f"pmod(xxhash64({id_column}), {num_slices})"
            all_slices = f"explode(sequence(0L, {num_slices} - 1))"
            tiled = tiled.withColumn(
                f"_{side}_slice", expr(hash_slice if id_column else all_slices)
            )
        return tiled.drop("_query_slices", "_candidate_slices")

    def search(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Run `search_fn` on each tile assigned by `place`; it must return the `schema` columns."""
        tile_keys = [*self.slices.keys, "_query_slice", "_candidate_slice"]
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            if not len(tile_queries) or not len(tile_candidates):
                return arrow_schema.empty_table()
            return pa.table(
                list(search_fn(tile_queries, tile_candidates)), schema=arrow_schema
            )

        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        shuffle_partitions = shuffle_partition_count(queries.sparkSession)
        num_waves = min(
            max(self.tile_count // (shuffle_partitions * _TILES_PER_TASK), 1),
            _MAX_WAVES,
        )
        num_partitions = max(min(self.tile_count, num_waves * shuffle_partitions), 1)
        # Re-alias the columns to avoid ambiguous references when both sides share a source DataFrame.
        left, right = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
            for df in (queries, candidates)
        )
        return left.cogroup(right).applyInArrow(search_tile, schema)
