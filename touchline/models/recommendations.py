"""Recommend players using item-based collaborative filtering on managers' pickups.

For each pair of players, the model stores the share of the first player's holders who picked up
the second during the season. A candidate's score for a manager is the mean of that share over all
players the manager has held.

Unknown player ids make the candidate pool grow with the number of picks. The model is therefore a
sparse table of observed pairs, and is never fully loaded into a task or the driver.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import latest_gameweek
from touchline.operators.cooccurrence import count_cooccurrences
from touchline.operators.frames import union_by_name
from touchline.operators.ordering import with_row_number, top_n_per_group
from touchline.operators.squads import filter_filled_slots
from touchline.schemas import EMPTY_SLOT
from touchline.session import materialize

# Smoothing term added to each holder count so that rarely held players do not dominate.
_DAMPING_HOLDERS = 20
# Shares are stored as fixed-point millionths, so sums are exact and ties break deterministically.
_SCALE = 1_000_000
# Scoring keeps a few arrays of this many 8-byte cells in memory at a time.
_SCORING_CELLS = 2_000_000
# Narrow bands separate rare candidates from popular ones, so that they can be pruned.
_BAND_WIDTH = 256


def build_manager_interactions(allocation: DataFrame) -> DataFrame:
    """Return one row per manager with picks before the latest gameweek, with three player arrays.

    `held` contains all of those players, and `picked_up` the ones not in the initial squad.
    `held_out` contains players first picked in the latest gameweek, and is only used for evaluation.
    """
    player_id = F.col("player_id")
    first_week = F.col("since")
    first_picks = (
        filter_filled_slots(allocation)
        .groupBy("manager_id", player_id)
        .agg(F.min("gameweek").alias("since"))
        .withColumn("is_past", first_week < latest_gameweek(allocation))
    )
    picks_by_manager = first_picks.groupBy("manager_id").agg(
        F.min(first_week).alias("start"),
        F.collect_list(F.when(F.col("is_past"), F.struct(player_id, first_week))).alias(
            "past"
        ),
        F.collect_list(F.when(~F.col("is_past"), player_id)).alias("held_out"),
    )
    pickups = F.filter("past", lambda pick: pick["since"] > F.col("start"))
    return materialize(
        picks_by_manager.filter("size(past) > 0").select(
            "manager_id",
            F.col("past.player_id").alias("held"),
            pickups["player_id"].alias("picked_up"),
            "held_out",
        )
    )


def _count_holders(managers: DataFrame) -> DataFrame:
    return (
        managers.select(F.explode("held").alias("player_id"))
        .groupBy("player_id")
        .count()
    )


def recommend(
    managers: DataFrame, count: int = 5, max_cells: int = _SCORING_CELLS
) -> DataFrame:
    """Return the top `count` players each manager has not held, with `place` and `score`.

    `managers` is the output of `build_manager_interactions`. It is hash-partitioned into blocks of
    up to roughly `max_cells` `held` entries. A task receives a block, followed by the shares of only
    the players held in it, in candidate bands of at most `max_cells` cells each. The result is
    independent of the block and band boundaries.
    """
    holder_counts = materialize(_count_holders(managers))
    num_entries = holder_counts.agg(F.sum("count")).first()[0] or 0
    num_blocks = max(
        ceil(num_entries / max_cells),
        managers.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = F.pmod(F.xxhash64("manager_id"), F.lit(num_blocks)).cast("int")
    manager_blocks = managers.select(
        block_id.alias("block"), F.lit(-1).alias("band"), "manager_id", "held"
    )

    player_id = F.explode(F.array_append("held", EMPTY_SLOT))
    block_players = materialize(
        manager_blocks.select("block", player_id.alias("player_id")).distinct()
    )
    max_players = (
        block_players.groupBy("block").count().agg(F.max("count")).first()[0] or 1
    )
    model = _model(
        managers,
        holder_counts,
        width=min(max(max_cells // max_players, 1), _BAND_WIDTH),
    )

    scoring_df = union_by_name(
        [manager_blocks, model.join(block_players, "player_id")]
    ).repartitionById(num_blocks, "block")
    scores = _top_candidates_by_block(
        scoring_df.sortWithinPartitions("block", "band"), count, max_cells
    )
    top_candidates = top_n_per_group(
        scores, "manager_id", [F.desc("score"), "player_id"], count, "place"
    )
    return top_candidates.select("manager_id", "place", "player_id", "score")


def _model(managers: DataFrame, holder_counts: DataFrame, width: int) -> DataFrame:
    """Build sparse `candidates` and `shares` arrays per held player and `band` of `width` candidates.

    Bands are ordered by descending holder count. The empty slot, which no manager holds, is a
    sentinel that lists every candidate, so that players with no pickups can also be recommended.
    """
    ranked_players = with_row_number(
        holder_counts, [F.desc("count"), "player_id"], "rank"
    )
    bands = ranked_players.selectExpr(
        "player_id AS candidate", f"(rank - 1) div {width} AS band"
    )
    share = F.rint(
        F.col("pickups") / (F.col("count") + _DAMPING_HOLDERS) * _SCALE
    ).cast("int")
    shares = (
        count_cooccurrences(managers, "held", "picked_up")
        .toDF("player_id", "candidate", "pickups")
        .join(holder_counts, "player_id")
        .select("player_id", "candidate", share.alias("share"))
        .join(bands, "candidate")
    )
    sentinel_rows = bands.withColumns(
        {"player_id": F.lit(EMPTY_SLOT), "share": F.lit(0)}
    )
    return materialize(
        union_by_name([shares, sentinel_rows])
        .groupBy("band", "player_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("candidate", "share"))).alias("cells")
        )
        .selectExpr(
            "band",
            "player_id",
            "cells.candidate AS candidates",
            "cells.share AS shares",
        )
    )


def _top_candidates_by_block(
    scoring_df: DataFrame, count: int, max_cells: int
) -> DataFrame:
    """Return each manager's top candidates. A block's manager rows must precede its band rows."""

    # These functions are nested so that they are pickled by value; executors only need numpy.
    def split_by_block_and_band(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = np.diff(batch["block"].to_numpy()) | np.diff(
                batch["band"].to_numpy()
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changes) + 1, len(batch)]
            ):
                yield batch[start:end]

    def flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        lists = column.combine_chunks()
        return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()

    def build_share_matrix(
        band: pa.Table, players: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        flat_candidates, lengths = flatten_lists(band["candidates"])
        candidates, columns = np.unique(flat_candidates, return_inverse=True)
        rows = np.searchsorted(players, band["player_id"].to_numpy()).repeat(lengths)
        shares = np.zeros((len(players), len(candidates)))
        shares[rows, columns] = flatten_lists(band["shares"])[0]
        # Mask candidates the manager has already held by forcing their sums to -inf.
        shares[players[:, None] == candidates] = -np.inf
        return candidates, shares

    def batch_by_size(
        rows: np.ndarray, sizes: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        for size in np.unique(sizes).tolist():
            bucket = rows[sizes == size]
            batch_size = max(max_cells // (size * width), 1)
            yield from np.split(bucket, range(batch_size, len(bucket), batch_size))

    def score_block(
        managers: pa.Table, bands: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        held, sizes = flatten_lists(managers["held"])
        players = np.union1d(held, [EMPTY_SLOT])
        held = np.searchsorted(players, held)
        offsets = sizes.cumsum() - sizes
        top_sums = np.full((len(managers), count), -np.inf)
        top_ids = np.zeros(top_sums.shape, np.int64)

        for band in bands:
            candidates, shares = build_share_matrix(band, players)
            # Prune by upper bound: no candidate can exceed the sum of each held player's max share.
            upper_bounds = np.add.reduceat(shares.max(axis=1)[held], offsets)
            active_rows = np.flatnonzero(
                upper_bounds >= top_sums.min(axis=1, initial=np.inf)
            )
            for rows in batch_by_size(active_rows, sizes[active_rows], len(candidates)):
                sums = shares[
                    held[offsets[rows, None] + np.arange(sizes[rows[0]])]
                ].sum(axis=1)
                ids = np.hstack(
                    [top_ids[rows], np.broadcast_to(candidates, sums.shape)]
                )
                sums = np.hstack([top_sums[rows], sums])
                top_indices = np.lexsort((ids, -sums))[:, :count]
                top_ids[rows] = np.take_along_axis(ids, top_indices, axis=1)
                top_sums[rows] = np.take_along_axis(sums, top_indices, axis=1)

        manager_ids = managers["manager_id"].combine_chunks()
        for rank in range(count):
            scores = top_sums[:, rank] / (sizes * float(_SCALE))
            columns = {
                "manager_id": manager_ids,
                "player_id": top_ids[:, rank],
                "score": scores,
            }
            yield pa.record_batch(columns).filter(scores >= 0)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(
            split_by_block_and_band(batches), lambda batch: batch["block"][0].as_py()
        ):
            bands = groupby(block, lambda batch: batch["band"][0].as_py())
            tables = (pa.Table.from_batches(band) for _, band in bands)
            yield from score_block(next(tables), tables)

    return scoring_df.mapInArrow(
        score_partition, "manager_id bigint, player_id bigint, score double"
    )


def evaluate_recommendations(recommendations: DataFrame, managers: DataFrame) -> dict:
    """Return the held-out pickup count, the hit count and the expected hits of a random baseline."""
    recs_by_manager = recommendations.groupBy("manager_id").agg(
        F.collect_list("player_id").alias("offered")
    )
    num_candidates = _count_holders(managers).agg(F.count("*")).scalar() - F.size(
        "held"
    )
    num_pickups = F.size("held_out")
    metrics = (
        managers.join(recs_by_manager, "manager_id")
        .withColumn("odds", F.size("offered") / num_candidates)
        .agg(
            F.sum(num_pickups).alias("pickups"),
            F.sum(F.size(F.array_intersect("held_out", "offered"))).alias("hits"),
            F.sum(num_pickups * F.col("odds")).alias("hits_by_chance"),
        )
    )
    return metrics.first().asDict()
