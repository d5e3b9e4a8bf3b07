"""Rating expressions: the star scale, error metrics and random fold assignment."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    isnan,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from starcast.layout import MAX_STARS, MIN_STARS, PAIR_KEYS

SEED = 42
FOLDS = ("train", "validation", "test")
ERROR_BUCKETS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")


def clamp_stars(score: Column) -> Column:
    """Clamp a score to the star scale without rounding it. Null and NaN pass through."""
    exceeds_max = (score > MAX_STARS) & ~isnan(score)
    return (
        when(exceeds_max, MAX_STARS).when(score < MIN_STARS, MIN_STARS).otherwise(score)
    )


def half_stars(stars: Column) -> Column:
    """Round to the nearest half star, with ties rounded up."""
    return floor(stars * 2 + 0.5) / 2


def prediction_error() -> Column:
    """Return the signed prediction error, which is positive when the model overpredicts."""
    return col("prediction") - col("true_star")


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into the root mean square error (RMSE)."""
    return sqrt(avg(error * error))


def error_bucket(error: Column) -> Column:
    """Return the index in `ERROR_BUCKETS` of the bucket containing the absolute error."""
    last = len(ERROR_BUCKETS) - 1
    return when(F.abs(error) >= last, last).otherwise(floor(F.abs(error))).cast("int")


def _pair_uniform_hash(salt: str, seed: int) -> Column:
    """Hash the user-business pair, salt and seed to a deterministic uniform value in [0, 1)."""
    modulus = 1 << 32
    return pmod(xxhash64(lit(f"{salt}:{seed}"), *PAIR_KEYS), lit(modulus)) / modulus


def fold(seed: int = SEED, train: float = 0.6, validation: float = 0.2) -> Column:
    """Assign a fold by pair hash, which keeps a pair's rows together without a shuffle."""
    pair_hash = _pair_uniform_hash("fold", seed)
    eval_fold = when(pair_hash < train + validation, "validation").otherwise("test")
    return when(pair_hash < train, "train").otherwise(eval_fold)


def is_holdout(seed: int = SEED, fraction: float = 0.2) -> Column:
    """Flag pairs held out from interaction model training, independently of `fold`."""
    return _pair_uniform_hash("holdout", seed) < fraction
