"""Distributed row numbering and preceding-value lookups for data too large for one task.

Spark evaluates each window partition in a single task. These operators instead range-partition the
data into slices of similar size, process each slice separately, and carry over a summary of the
preceding slices. The slices are materialized because range boundaries are sampled and could change
on recomputation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.numbers import or_zero
from touchline.operators.skew import salted_join
from touchline.session import materialize


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`. `order_by` must have no ties."""
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sliced = materialize(df.orderBy(*order_by).withColumns(id_columns))

    # One row per slice keeps both the unpartitioned window and the broadcast small.
    slice_stats = sliced.groupBy("_slice").agg(
        F.count("*").alias("size"), F.min("_serial").alias("low")
    )
    rows_before = or_zero(
        F.sum("size").over(preceding_rows_window(Window.orderBy("_slice")))
    )
    offsets = slice_stats.select(
        "_slice", (rows_before + 1 - F.col("low")).alias("_shift")
    )

    row_number = F.col("_serial") + F.col("_shift")
    return sliced.join(F.broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key as `output_col`, along with `group_size`."""
    numbered = with_row_number(df, [key, *order_by], output_col)
    group_aggs = (F.min(output_col).alias("_first"), F.count("*").alias("group_size"))
    joined = salted_join(numbered, numbered.groupBy(key).agg(*group_aggs), key)
    return joined.withColumn(output_col, F.col(output_col) - F.col("_first") + 1).drop(
        "_first"
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the last non-null preceding value of each expression in `values`, per key.

    Rows are sorted ascending by `order_by`. Also adds `position`, the 1-based row number within
    the key. `keys` must not be null and `order_by` must have no ties.
    """
    partitioned = df.withColumns(dict(values)).repartitionByRange(*keys, *order_by)
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    carryover = _compute_slice_carryover(sliced, keys, order_by, list(values))

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    preceding_values = {
        name: F.coalesce(
            F.last(name, True).over(preceding_rows_window(slice_window)),
            f"_inherited.{name}",
        )
        for name in values
    }
    position = F.row_number().over(slice_window) + or_zero("_inherited._rows")
    return (
        sliced.join(F.broadcast(carryover), ["_slice", *keys], "left")
        .withColumns({**preceding_values, "position": position})
        .drop("_slice", "_inherited")
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute per-key row counts and last values from earlier slices (at most two rows per slice)."""
    # Only the last key of a slice can continue into the next slice.
    last_keys = sliced.groupBy("_slice").agg(F.max(F.struct(*keys)).alias("key"))
    boundary_rows = sliced.join(
        F.broadcast(last_keys.select("key.*")), list(keys), "left_semi"
    )
    sort_key = F.struct(*order_by)
    summaries = boundary_rows.groupBy("_slice", *keys).agg(
        F.count("*").alias("_rows"),
        *(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in value_cols
        ),
    )
    preceding_slices = preceding_rows_window(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    carryover = F.struct(
        F.sum("_rows").over(preceding_slices).alias("_rows"),
        *(F.last(name, True).over(preceding_slices).alias(name) for name in value_cols),
    )
    return summaries.select("_slice", *keys, carryover.alias("_inherited"))


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `output_col`.

    Spark pushes the row number limit down to each task before the shuffle, so large groups are
    truncated on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    top_rows = df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
    return top_rows.withColumn(output_col, F.col(output_col).cast("bigint"))
