"""Count id co-occurrences without exploding each row into pairs.

Each task converts a batch of rows to indicator matrices and multiplies them, which gives the counts
for the whole batch at once. Spark then sums the partial counts. The output of a batch is bounded by
the square of the number of distinct players, regardless of the number and size of its squads.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 16_000_000
# A count takes ten times more memory as an output row than as a cell of the matrix product.
_CELLS_PER_BLOCK = 500_000


def count_cooccurrences(
    df: DataFrame, left_col: str, right_col: str, max_cells: int = MAX_CELLS
) -> DataFrame:
    """For each id pair (a, b), count the rows where `left_col` contains a and `right_col` contains b.

    If both are the same column the counts are symmetric, and only those with a <= b are returned.
    A batch with so many distinct ids that a matrix would exceed `max_cells` is split in half. The
    product is computed and yielded in blocks, which also bounds memory for a single row with very
    long arrays.
    """
    is_symmetric = left_col == right_col

    # The functions are nested so that they are pickled by value; executors need only numpy.
    def encode_ids(
        id_lists: pa.ListArray,
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        ids, col_indices = np.unique(id_lists.flatten().to_numpy(), return_inverse=True)
        return ids, (
            np.repeat(np.arange(len(id_lists)), id_lists.value_lengths().to_numpy()),
            col_indices,
        )

    def build_indicator_matrix(
        coords: tuple[np.ndarray, ...], num_rows: int, start: int, end: int
    ) -> np.ndarray:
        row_indices, col_indices = coords
        in_block = (start <= col_indices) & (col_indices < end)
        matrix = np.zeros((num_rows, end - start), np.float32)
        matrix[row_indices[in_block], col_indices[in_block] - start] = 1
        return matrix

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (ids_a, coords_a), (ids_b, coords_b) = encode_ids(batch.column(0)), encode_ids(
            batch.column(1)
        )
        num_rows = len(batch)
        num_ids = max(len(ids_a), len(ids_b))
        if num_rows > 1 and num_ids * max(num_ids, num_rows) > max_cells:
            yield from count_batch(batch[: num_rows // 2])
            yield from count_batch(batch[num_rows // 2 :])
            return
        matrix_b = build_indicator_matrix(coords_b, num_rows, 0, len(ids_b))
        block_size = max(min(max_cells, _CELLS_PER_BLOCK) // max(len(ids_b), 1), 1)
        for start in range(0, len(ids_a), block_size):
            counts = (
                build_indicator_matrix(
                    coords_a, num_rows, start, min(start + block_size, len(ids_a))
                ).T
                @ matrix_b
            )
            a, b = np.nonzero(np.triu(counts, start) if is_symmetric else counts)
            pairs = {"a": ids_a[start + a], "b": ids_b[b]}
            yield pa.record_batch({**pairs, "rows": counts[a, b].astype(np.int64)})

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch)

    id_arrays = df.select(
        F.col(left_col).alias("left"), F.col(right_col).alias("right")
    )
    partial_counts = id_arrays.mapInArrow(
        count_batches, "a bigint, b bigint, rows bigint"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("rows").alias("rows"))
