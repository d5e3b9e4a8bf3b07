"""Data-parallel training of the interaction model, with early stopping.

Examples are sharded once and cached. Each round is then one Spark job: every shard runs an epoch
of mini-batch updates from the same initial weights, and the results are averaged (local SGD;
Stich, ICLR 2019). Only weights and error sums are sent to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import count, groupby, islice, pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from starcast.functions.ratings import SEED
from starcast.functions.vectors import pack_vector
from starcast.layout import PROFILE_INPUTS, PROFILE_VECTOR_SIZES, TARGETS
from starcast.models.network import Layer, Network
from starcast.models.scaler import VARIANCE_FLOOR
from starcast.operators.batches import (
    BLOCK_ROWS,
    SMALL_BATCH_BYTES,
    Moments,
    limit_batch_bytes,
    as_float32_view,
    spool_batches,
    split_batches,
    compute_matrix_moments,
    reduce_partitions,
    stack_vector_columns,
    fill_missing_with_zero,
)
from starcast.runtime import at_most, sublinear_task_count, materialize, task_count

# Training stops after this many rounds without a lower holdout error, or at MAX_ROUNDS.
EARLY_STOPPING_PATIENCE = 5
MAX_ROUNDS = 50

# Examples are serialised as binary blocks of float32 rows: inputs, targets and a holdout flag.
_NUM_INPUTS = len(PROFILE_INPUTS)
_ROW_WIDTH = _NUM_INPUTS + len(TARGETS) + 1
_BLOCK_ROWS = 64
_BLOCKS_PER_BATCH = 128
_BLOCKS_PER_STATS_BATCH = 16

# Every round copies the cached examples several times between the JVM and Python. Small batches
# and chunks of this size keep the data in the CPU cache across those copies.
_CHUNK_ROWS = 256

# Limit the cache batch size, or Spark would cache all of a task's chunks in a single buffer.
_CACHE_BATCH_SIZE_CONF = "spark.sql.inMemoryColumnarStorage.batchSize"
_CHUNKS_PER_CACHE_BATCH = 8

# Spark counts a block as one row, so its per-batch row limit does not keep batches small.
_BATCH_BYTES = 8 * 1024 * 1024

# Joined examples are several times larger than the join's shuffle input. When sharding in place,
# keep the join's partitions small so that stragglers do not leave cores idle late in a round.
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_JOIN_TASK_BYTES = 16 * 1024 * 1024

# With fewer shards per partition than this, in-place shards would be skewed and poorly mixed.
_MIN_SHARDS_IN_PLACE = 3


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture of a new network and its training hyperparameters.

    The learning rate is multiplied by `cooling` after each round. A round is an improvement only
    if it lowers the best holdout error by more than the fraction `min_gain`. `tasks` sets the
    shard count; by default it grows with the data, and on large data a task runs several shards.
    """

    hidden: tuple[int, ...] = (64, 32)
    learning_rate: float = 0.02
    cooling: float = 0.85
    weight_decay: float = 0.3
    batch_rows: int = 256
    max_rounds: int = MAX_ROUNDS
    patience: int = EARLY_STOPPING_PATIENCE
    min_gain: float = 0.005
    seed: int = SEED
    tasks: int = 0


class RoundMetrics(NamedTuple):
    """Training and holdout MSE after a round (NaN if empty), and the best round so far."""

    round: int
    fit_mse: float
    holdout_mse: float
    best_round: int


class TrainingRun(NamedTuple):
    """The network after the last round, and the per-round loss curve."""

    network: Network
    curve: list[RoundMetrics]


def next_round_metrics(
    curve: Sequence[RoundMetrics],
    fit_mse: float,
    holdout_mse: float,
    min_gain: float = 0.0,
) -> RoundMetrics:
    """Build the next entry of the loss curve. A tied holdout error is not an improvement."""
    round_num = len(curve) + 1
    if (
        curve
        and not holdout_mse
        < (1 - min_gain) * curve[curve[-1].best_round - 1].holdout_mse
    ):
        return RoundMetrics(round_num, fit_mse, holdout_mse, curve[-1].best_round)
    return RoundMetrics(round_num, fit_mse, holdout_mse, round_num)


def should_stop(metrics: RoundMetrics, settings: NetworkSettings) -> bool:
    """Return whether the early stopping patience or the round limit has been reached."""
    stalled = metrics.round - metrics.best_round >= settings.patience
    return stalled or metrics.round >= settings.max_rounds


def train_network(
    examples: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    start: Network | None = None,
    scattered: bool = False,
) -> TrainingRun:
    """Fit the four targets with squared error loss, from scratch or warm-started from `start`.

    `examples` has the profile vectors, the target columns and `is_holdout`. Holdout rows are used
    only for early stopping. Layers before the first ReLU scale the inputs and are frozen. The
    default learning rate suits networks initialised here; imported ones may need a far lower one.

    Set `scattered` if the examples are already hash-partitioned, for example by a large join.
    Unless `tasks` is set, large enough partitions are then sharded in place, avoiding a shuffle.
    """
    spark = examples.sparkSession
    in_place = scattered and not settings.tasks
    with limit_batch_bytes(spark, _BATCH_BYTES):
        with (
            at_most(spark, _ADVISORY_PARTITION_SIZE_CONF, _JOIN_TASK_BYTES)
            if in_place
            else nullcontext()
        ):
            blocks = materialize(_to_blocks(examples, settings.seed))
    with (
        limit_batch_bytes(spark, SMALL_BATCH_BYTES),
        at_most(spark, _CACHE_BATCH_SIZE_CONF, _CHUNKS_PER_CACHE_BATCH),
    ):
        return _train(blocks, settings, start, in_place)


def _train(
    blocks: DataFrame, settings: NetworkSettings, start: Network | None, in_place: bool
) -> TrainingRun:
    tasks = blocks.rdd.getNumPartitions()
    moments = compute_matrix_moments(blocks, _iter_training_rows, _ROW_WIDTH - 1, tasks)
    network = start or _init_network(moments, settings)
    if not moments.weight:
        return TrainingRun(network, [])

    scaling = tuple(
        takewhile(lambda layer: layer.activation != "relu", network.layers[:-1])
    )
    target_std = math.sqrt(np.diag(moments.covariance)[_NUM_INPUTS:].mean()) or 1.0
    layers = _scale_outputs(network.layers[len(scaling) :], 1 / target_std)
    num_shards = settings.tasks or task_count(int(moments.weight))
    if in_place and num_shards >= _MIN_SHARDS_IN_PLACE * tasks:
        sharded_blocks = _assign_shards_in_place(blocks, moments.weight / num_shards)
    else:
        tasks = settings.tasks or sublinear_task_count(int(moments.weight))
        sharded_blocks = _assign_shards_by_shuffle(blocks, num_shards, tasks)
    shards = _to_shards(sharded_blocks, Network(scaling), target_std).persist()
    schedules = _iter_round_schedules(settings, moments.weight / num_shards)
    try:
        curve: list[RoundMetrics] = []
        # Each job evaluates its input weights while training the next round's weights.
        _, next_layers = _run_round(shards, tasks, layers, next(schedules))
        while not curve or not should_stop(curve[-1], settings):
            layers = next_layers
            mse, next_layers = _run_round(shards, tasks, layers, next(schedules))
            curve.append(
                next_round_metrics(
                    curve, *(mse * target_std**2).tolist(), settings.min_gain
                )
            )
    finally:
        shards.unpersist()
    return TrainingRun(Network((*scaling, *_scale_outputs(layers, target_std))), curve)


def _to_blocks(examples: DataFrame, seed: int) -> DataFrame:
    """Pack permuted examples into small blocks, each with a random sort key, `place`.

    Blocks are far cheaper to shuffle than individual rows.
    """
    vector_sizes = {**PROFILE_VECTOR_SIZES, "_labels": _ROW_WIDTH - _NUM_INPUTS}

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in filter(len, batches):
            rows = np.empty((len(batch), _ROW_WIDTH), np.float32)
            positions = np.argsort(rng.permutation(len(batch)))
            for start in range(0, len(batch), BLOCK_ROWS):
                chunk = stack_vector_columns(
                    batch.slice(start, BLOCK_ROWS), vector_sizes
                )
                rows[positions[start : start + BLOCK_ROWS]] = fill_missing_with_zero(
                    chunk
                )
            offsets = np.arange(0, len(rows), _BLOCK_ROWS)
            blocks = [rows[i : i + _BLOCK_ROWS].tobytes() for i in offsets]
            train_counts = np.add.reduceat(rows[:, -1] == 0, offsets, dtype=np.int64)
            sort_keys = rng.random(len(offsets))
            yield pa.record_batch(
                {"place": sort_keys, "fitted": train_counts, "block": blocks}
            )

    labels = pack_vector((*TARGETS, "is_holdout")).alias("_labels")
    schema = "place double, fitted bigint, block binary"
    labelled = examples.select(*PROFILE_VECTOR_SIZES, labels)
    return labelled.mapInArrow(
        lambda batches: spool_batches(pack_blocks(batches)), schema
    )


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a batch of blocks into inputs, targets and holdout flags."""
    rows = as_float32_view(batch["block"]).reshape(-1, _ROW_WIDTH)
    return rows[:, :_NUM_INPUTS], rows[:, _NUM_INPUTS:-1], rows[:, -1] > 0


def _iter_training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield matrices of asinh(inputs) and targets, with row weights that are 0 for holdout rows."""
    for inputs, targets, is_holdout in map(
        _unpack_batch, split_batches(batches, _BLOCKS_PER_STATS_BATCH)
    ):
        yield np.hstack([np.arcsinh(inputs), targets], dtype=float), 1.0 - is_holdout


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches that are sorted by `key_col` into (key, batch slices) pairs."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key_col].to_numpy())) + 1
            for start, end in pairwise((0, *boundaries, len(batch))):
                yield batch.slice(start, end - start)

    return groupby(split_by_key(), lambda batch: batch[key_col][0].as_py())


def _assign_shards_by_shuffle(
    blocks: DataFrame, num_shards: int, tasks: int
) -> DataFrame:
    """Assign each block a `shard` by hash, then repartition by shard."""
    sharded = blocks.withColumn("shard", pmod(F.hash("place"), lit(num_shards)))
    return sharded.repartitionById(tasks, "shard")


def _assign_shards_in_place(blocks: DataFrame, shard_rows: float) -> DataFrame:
    """Split each materialized partition into shards of about `shard_rows` training rows."""
    with_partition = blocks.withColumn("_part", spark_partition_id())
    sizes = dict(with_partition.groupBy("_part").sum("fitted").collect())
    counts = [
        max(round(sizes.get(part, 0) / shard_rows), 1) for part in range(max(sizes) + 1)
    ]
    local_id = pmod(F.hash("place"), lit(counts)[col("_part")])
    return with_partition.withColumn(
        "shard", local_id.cast("long") * len(counts) + col("_part")
    )


def _to_shards(
    blocks: DataFrame, input_scaler: Network, target_std: float
) -> DataFrame:
    """Randomly order and scale each shard's blocks, then repack them into chunks.

    The `stretch` column identifies the chunks that form one shuffle buffer during training.
    """

    def scale_chunk(
        inputs: np.ndarray, targets: np.ndarray, is_holdout: np.ndarray
    ) -> bytes:
        rows = np.column_stack(
            [input_scaler.predict(inputs), targets / target_std, is_holdout]
        )
        return rows.astype(np.float32).tobytes()

    def scale_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, slices in _group_sorted_batches(batches, "shard"):
            shard_blocks, buffer_ids = split_batches(slices, 1), count()
            while buffer := list(islice(shard_blocks, _BLOCKS_PER_BATCH)):
                inputs, targets, is_holdout = _unpack_batch(pa.concat_batches(buffer))
                offsets = range(_CHUNK_ROWS, len(inputs), _CHUNK_ROWS)
                splits = (
                    np.split(array, offsets) for array in (inputs, targets, is_holdout)
                )
                chunks = list(map(scale_chunk, *splits))
                key_columns = (
                    [key] * len(chunks) for key in (shard_id, next(buffer_ids))
                )
                yield pa.record_batch(
                    [*key_columns, chunks], ["shard", "stretch", "block"]
                )

    permuted = blocks.sortWithinPartitions("shard", "place").select("shard", "block")
    schema = "shard bigint, stretch bigint, block binary"
    return permuted.mapInArrow(
        lambda batches: spool_batches(scale_partition(batches)), schema
    )


def _init_network(moments: Moments, settings: NetworkSettings) -> Network:
    """Initialise a network whose predictions are close to the target means.

    Profile counts span five orders of magnitude, and a ReLU network would extrapolate badly on an
    unseen outlier, so inputs are asinh-transformed before they are standardised.
    """
    std = np.sqrt(np.diag(moments.covariance)[:_NUM_INPUTS] + VARIANCE_FLOOR)
    rng = np.random.default_rng(settings.seed)
    shapes = pairwise((_NUM_INPUTS, *settings.hidden, len(TARGETS)))
    *hidden, output = (
        rng.normal(0, math.sqrt(2 / sum(shape)), shape) for shape in shapes
    )
    return Network(
        (
            Layer("asinh", np.eye(_NUM_INPUTS), np.zeros(_NUM_INPUTS)),
            Layer("linear", np.diag(1 / std), -moments.mean[:_NUM_INPUTS] / std),
            *(Layer("relu", weights, np.zeros(weights.shape[1])) for weights in hidden),
            Layer("linear", 0.1 * output, moments.mean[_NUM_INPUTS:]),
        )
    )


def _scale_outputs(layers: Sequence[Layer], factor: float) -> list[Layer]:
    *hidden, output = layers
    return [
        *hidden,
        Layer(output.activation, output.weights * factor, output.bias * factor),
    ]


class _RoundSchedule(NamedTuple):
    batch_rows: int
    steps: float
    rate: float
    decay: float
    seed: tuple[int, int]


def _iter_round_schedules(
    settings: NetworkSettings, shard_rows: float
) -> Iterator[_RoundSchedule]:
    """Yield each round's optimizer settings, with exponential learning rate decay."""
    steps = shard_rows / settings.batch_rows
    for epoch in count():
        lr = settings.learning_rate * settings.cooling**epoch
        yield _RoundSchedule(
            settings.batch_rows,
            steps,
            lr,
            settings.weight_decay,
            (settings.seed, epoch),
        )


def _flatten_layers(layers: Sequence[Layer]) -> np.ndarray:
    return np.concatenate(
        [np.vstack([layer.weights, layer.bias]).ravel() for layer in layers]
    )


def _unflatten_layers(params: np.ndarray, template: Sequence[Layer]) -> list[Layer]:
    """Return layers shaped like `template` as views into a flat parameter vector."""
    ends = np.cumsum([layer.weights.size + layer.bias.size for layer in template])
    parts = (
        p.reshape(-1, len(layer.bias))
        for p, layer in zip(np.split(params, ends), template)
    )
    return [
        Layer(layer.activation, part[:-1], part[-1])
        for part, layer in zip(parts, template)
    ]


class _ShardOptimizer:
    """Adam with decoupled weight decay (AdamW) over one shard's copy of the weights."""

    def __init__(self, layers: Sequence[Layer], schedule: _RoundSchedule):
        self.pace, self.steps = schedule, 0
        self.parameters = _flatten_layers(layers).astype(np.float32)
        self.gradient, self.momentum, self.energy = np.zeros(
            (3, len(self.parameters)), np.float32
        )
        self.layers = _unflatten_layers(self.parameters, layers)
        self.slopes = _unflatten_layers(self.gradient, layers)

    def step(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        # Decay the learning rate within the epoch to limit noise from the last mini-batches.
        lr = self.pace.rate * max(1 - self.steps / self.pace.steps, 0.1)
        activations = [inputs]
        for layer in self.layers:
            activations.append(layer.apply(activations[-1]))
        grad = (activations[-1] - targets) / len(inputs)
        for depth, layer in reversed(list(enumerate(self.layers))):
            if layer.activation == "relu":
                grad *= activations[depth + 1] > 0
            elif layer.activation == "asinh":
                grad /= np.cosh(activations[depth + 1])
            self.slopes[depth].weights[:] = activations[depth].T @ grad
            self.slopes[depth].bias[:] = grad.sum(axis=0)
            if depth:
                grad = grad @ layer.weights.T
            layer.weights[:] *= 1 - lr * self.pace.decay

        self.steps += 1
        self.momentum += 0.1 * (self.gradient - self.momentum)
        self.energy += 0.001 * (self.gradient**2 - self.energy)
        denom = np.sqrt(self.energy / (1 - 0.999**self.steps)) + 1e-7
        self.parameters -= lr / (1 - 0.9**self.steps) * self.momentum / denom


def _squared_errors(
    layers: Sequence[Layer], inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each row's mean squared error. Inputs must have no missing values."""
    activations = inputs
    for layer in layers:
        activations = layer.apply(activations)
    return np.square(activations - targets).mean(axis=1)


def _run_round(
    shards: DataFrame, tasks: int, layers: Sequence[Layer], schedule: _RoundSchedule
) -> tuple[np.ndarray, list[Layer]]:
    """Return the training and holdout MSE of `layers`, and the layers after one more epoch."""

    def train_shard(shard_id: int, chunks: Iterable[pa.RecordBatch]) -> tuple:
        rng = np.random.default_rng([*schedule.seed, shard_id])
        optimizer = _ShardOptimizer(layers, schedule)
        snapshot = _unflatten_layers(optimizer.parameters.copy(), layers)
        counts, error_sums = np.zeros(2), np.zeros(2)
        for _, buffer in _group_sorted_batches(chunks, "stretch"):
            inputs, targets, is_holdout = _unpack_batch(pa.concat_batches(list(buffer)))
            counts += np.bincount(is_holdout, minlength=2)
            error_sums += np.bincount(
                is_holdout, _squared_errors(snapshot, inputs, targets), 2
            )
            train_indices = rng.permutation(np.flatnonzero(~is_holdout))
            steps = max(1, round(len(train_indices) / schedule.batch_rows))
            for batch_indices in filter(len, np.array_split(train_indices, steps)):
                optimizer.step(inputs[batch_indices], targets[batch_indices])
        return counts, error_sums, counts[0] * optimizer.parameters.astype(float)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            train_shard(shard_id, chunks)
            for shard_id, chunks in _group_sorted_batches(batches, "shard")
        )

    counts, error_sums, param_sums = reduce_partitions(
        shards, train_partition, partitions=tasks
    )
    return error_sums / np.where(counts > 0, counts, np.nan), _unflatten_layers(
        param_sums / counts[0], layers
    )
