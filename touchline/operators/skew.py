"""Joins that keep tasks balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side was just aggregated by the join key. Use `salted_join` for those
joins. AQE also detects skew by input bytes, so it misses keys with narrow rows and many matches on
both sides. Use `fan_out_join` for those.

Both materialize their hot keys as a table of known size, however many there are. Spark broadcasts
it if it is small, and can otherwise split the lookup join, which does not fan out. Salts are hashed
from row content, so they are deterministic across task retries and duplicate rows stay co-located.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize, get_shuffle_task_count

ROWS_PER_TASK = 10_000

# Enough blocks per task to distribute a key evenly; more would only replicate more rows.
_BLOCKS_PER_TASK = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return `left.join(right, key, how)`, salting hot keys in `left` to split them across tasks.

    Each row with a hot key gets a salt, and the matching rows in `right` are replicated once per
    salt. `left` is read several times.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies made of the other side")
    num_salts = F.ceil(F.count("*") / rows_per_task).alias("_salts")
    hot_keys = left.groupBy(key).agg(num_salts).filter("_salts > 1")
    if hot_keys.isEmpty():
        return left.join(right, key, how)

    hot_keys = materialize(hot_keys)
    salted = left.join(hot_keys, key, "left").withColumn(
        "_salt", _hash_salt(left, "_salts")
    )
    replicated = right.join(hot_keys, key, "left").withColumn(
        "_salt", _explode_salts("_salts")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return `left.join(right, keys)`, splitting keys with high fan-out into blocks.

    Each key's output is the Cartesian product of its left and right rows, which is split into a
    grid of near-square blocks to minimize input replication. Both sides are read several times.
    """
    keys, num_tasks = list(keys), get_shuffle_task_count(left.sparkSession)
    hot_keys = find_fan_out_keys(left, right, keys, rows_per_task)
    if hot_keys.isEmpty():
        return left.join(right, keys)

    hot_keys, block_cols = materialize(hot_keys), ["_row", "_column", "_task"]
    # Assign blocks round-robin to a fixed number of partitions, which Spark will not coalesce.
    partition_id = F.pmod(
        F.hash(*keys) + F.expr("_row * coalesce(_across, 1) + _column"), num_tasks
    )

    def partition_by_block(
        df: DataFrame, block_row: Column, block_column: Column
    ) -> DataFrame:
        salted = df.join(hot_keys, keys, "left").withColumns(
            {"_row": block_row, "_column": block_column}
        )
        assigned = salted.withColumn("_task", partition_id.cast("int")).drop(
            "_down", "_across"
        )
        return assigned.repartitionById(num_tasks, "_task")

    left_blocks = partition_by_block(
        left, _hash_salt(left, "_down"), _explode_salts("_across")
    )
    right_blocks = partition_by_block(
        right, _explode_salts("_down"), _hash_salt(right, "_across")
    )
    return left_blocks.join(right_blocks, [*keys, *block_cols]).drop(*block_cols)


def find_fan_out_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return keys whose join output is too large for one task, with their block grid dimensions."""
    combined = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    left_count = F.count_if("_is_left")
    right_count = F.count_if(~F.col("_is_left"))
    max_blocks = F.lit(_BLOCKS_PER_TASK * get_shuffle_task_count(left.sparkSession))
    num_blocks = F.least(left_count / rows_per_task * right_count, max_blocks)
    grid_rows = F.ceil(
        F.least(F.sqrt(F.try_divide(num_blocks * left_count, right_count)), num_blocks)
    )
    grid_dims = (
        grid_rows.alias("_down"),
        F.ceil(F.try_divide(num_blocks, grid_rows)).alias("_across"),
    )
    return combined.groupBy(*keys).agg(*grid_dims).filter("_down * _across > 1")


def _hash_salt(df: DataFrame, num_salts_col: str) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.coalesce(num_salts_col, F.lit(1)))


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(num_salts_col, F.lit(1)) - 1))
