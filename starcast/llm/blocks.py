"""Split groups of any size into bounded blocks for pairwise text comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    lag,
    pmod,
    struct,
    when,
    xxhash64,
)

from starcast.operators.joins import Dimension, attach
from starcast.runtime import stored


def assign_blocks(
    rows: DataFrame, partition_key: Column, weight: Column, capacity: int
) -> DataFrame:
    """Hash each partition's rows by `id` into blocks of about `capacity` total weight.

    Returns the materialized rows with a `block` struct of the block's expected `load` and `name`.
    """
    keyed_df = rows.withColumn("side", partition_key)
    totals_df = stored(keyed_df.groupBy("side").agg(F.sum(weight).alias("total")))
    num_blocks = ceil(col("total") / capacity)
    block = struct(
        ceil(col("total") / num_blocks).alias("load"),
        xxhash64("side", pmod(xxhash64("id"), num_blocks)).alias("name"),
    )
    joined_df = attach(keyed_df, Dimension.stored(totals_df, "side"))
    return stored(joined_df.select(*rows.columns, block.alias("block")))


def find_block_pairs(members_df: DataFrame, group_col: str) -> DataFrame:
    """Return distinct pairs of blocks that share a group, including self-pairs.

    The block with the higher load is the `host`. Pairs within the same `clique` are skipped,
    as all their texts are already known to be similar.
    """
    blocks_df = members_df.selectExpr(
        group_col, "block", "clique", "xxhash64(clique) AS kind"
    )
    blocks_df = stored(blocks_df.distinct())
    cliques_df = blocks_df.selectExpr(group_col, "kind AS other").distinct()
    hosts_df = blocks_df.join(cliques_df, group_col).filter(
        "kind != other OR clique IS NULL"
    )
    guests_df = blocks_df.selectExpr(group_col, "kind AS other", "block AS guest")
    pairs_df = hosts_df.join(guests_df, [group_col, "other"]).selectExpr(
        "block AS host", "guest"
    )
    return pairs_df.filter("host >= guest").distinct()


def replicate_to_tiles(
    rows: DataFrame, pairs_df: DataFrame, capacity: int
) -> DataFrame:
    """Replicate rows to each tile that uses their `block`, adding `host`, `party` and `is_guest`.

    Each host's guest blocks are grouped into batches of about `capacity`, so a full host block
    is not replicated once per small guest block. `party` is the batch ID; batch -1 holds only
    the host block, for comparison with itself.
    """
    host_window = Window.partitionBy("host").orderBy("guest")
    preceding_load = F.sum("guest.load").over(host_window) - col("guest.load")
    batch_id = when(expr("host = guest"), -1).otherwise(
        floor(preceding_load / capacity)
    )
    tile_assignments_df = (
        pairs_df.withColumn("party", batch_id)
        .withColumn("opens", ~lag("party").over(host_window).eqNullSafe(col("party")))
        .withColumn(
            "seated", expr("array(if(opens, host, NULL), if(party < 0, NULL, guest))")
        )
        .selectExpr(
            "host.name AS host", "party", "posexplode(seated) AS (is_guest, block)"
        )
    )
    return rows.join(tile_assignments_df, "block")
