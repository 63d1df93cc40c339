"""Tests for the query plan and partitioning properties that jobs need to scale on a large cluster."""

import random
import re
import tracemalloc
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.awkward import EdgeCaseSeason
from tests.support import (
    assert_same_rows,
    create_df,
    create_bigint_df,
    settings,
    run_reference_query,
    write_tables,
)
from touchline.models.recommendations import build_manager_interactions, recommend
from touchline.operators.audits import profile_tables
from touchline.operators.cooccurrence import count_cooccurrences
from touchline.operators.ordering import with_preceding_values
from touchline.operators.ratings import manager_ratings
from touchline.operators.similarity import generate_candidate_pairs
from touchline.operators.skew import fan_out_join, salted_join
from touchline.operators.standings import build_request_standings
from touchline.operators.transfers import find_league_trades
from touchline.queries.catalog import QUERIES
from touchline.schemas import (
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    SEASON_GAMEWEEKS,
    SQUAD_SIZE,
    STANDINGS,
)
from touchline.session import materialize
from touchline.sources.folder import TableFolder

SKEWED_ROWS = [(1 if row_id < 600 else row_id // 4, row_id) for row_id in range(1000)]


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def plan_of(spark, data_root, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's Parquet writes and final result."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def explain_query(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def peak_task_mb(spark, tmp_path, monkeypatch):
    """Return a function reporting the peak memory in MB allocated so far by any task's mapInArrow function."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_tracing(df, func, schema):
        def trace_memory(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                (tmp_path / f"{tracemalloc.get_traced_memory()[1]}.peak").touch()
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_tracing)
    return lambda: max(int(path.stem) for path in tmp_path.glob("*.peak")) / 1e6


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def create_unchanged_picks(spark, num_managers):
    """Materialize a season of picks with no squad changes, storing each squad's rows contiguously."""
    return materialize(
        spark.range(num_managers)
        .selectExpr(
            "id AS manager_id",
            f"explode(sequence(1L, {SEASON_GAMEWEEKS}L)) AS gameweek",
        )
        .selectExpr("*", f"explode(sequence(1L, {SQUAD_SIZE}L)) AS squad_position")
        .selectExpr("*", f"manager_id * {SQUAD_SIZE} + squad_position AS player_id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, like_a_cluster, how):
    left_df = create_bigint_df(
        spark,
        "key id",
        SKEWED_ROWS + [(key, -n) for key in (None, 7) for n in range(50)],
    )
    right_df = create_bigint_df(
        spark, "key value", [(1, 10), (1, 11), (1, 11), (200, 12), (None, 13), (5, 14)]
    )
    assert_same_rows(
        salted_join(left_df, right_df, "key", how, 10),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_splits_hot_key(spark, like_a_cluster):
    left_df = create_bigint_df(spark, "key id", SKEWED_ROWS)
    right_df = left_df.groupBy("key").agg(F.max("id").alias("top"))
    assert max_partition_fraction(left_df.join(right_df, "key")) > 0.6
    assert (
        max_partition_fraction(salted_join(left_df, right_df, "key", rows_per_task=10))
        < 0.25
    )


def test_salted_join_rejects_join_types_that_preserve_replicated_side(spark):
    with pytest.raises(ValueError, match="full join"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_fan_out_join_matches_plain_join_and_splits_hot_key(spark, like_a_cluster):
    left_df = create_bigint_df(
        spark, "key a", [*SKEWED_ROWS, (None, 0), (7, 1), (7, 1)]
    )
    right_df = create_bigint_df(
        spark, "key b", [*SKEWED_ROWS[560:], (None, 0), *((7, n) for n in range(90))]
    )
    joined_df = fan_out_join(left_df, right_df, ["key"], rows_per_task=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.25


def test_request_standings_avoid_skew_for_frequently_requested_tied_league(spark):
    constant_columns = {
        name: F.lit(1).cast(data_type) for name, data_type in STANDINGS.fields[1:]
    }
    standings_df = materialize(
        spark.range(1000).toDF("manager_id").withColumns(constant_columns)
    )
    requests_df = spark.range(300).selectExpr("id AS request_id", "1L AS league_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = build_request_standings(standings_df, requests_df)
        assert result_df.count() == 300_000
        assert max_partition_fraction(result_df) < 0.25


def test_candidate_pairs_avoid_skew_for_near_duplicate_squads(spark):
    rng = random.Random(0)
    base_squad = range(1000, 1015)
    variants = [
        sorted(rng.sample(range(600), 2) + rng.sample(base_squad, 13))
        for _ in range(3000)
    ]
    squads_df = spark.createDataFrame(
        list(enumerate(variants)), "id bigint, items array<bigint>"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            max_partition_fraction(generate_candidate_pairs(squads_df, Fraction(3, 4)))
            < 0.25
        )


def test_recommendation_memory_is_bounded_with_many_rare_players(spark, peak_task_mb):
    picks_df = spark.range(6000).selectExpr(
        "id + 1 AS player_id", "id div 3 AS manager_id", "id % 3 + 1 AS gameweek"
    )
    assert recommend(build_manager_interactions(picks_df)).count() == 2000 * 5
    assert peak_task_mb() < 64


@pytest.mark.parametrize(
    ("right", "pairs"), [("x", 2500 * 2501 // 2), ("y", 2500 * 1200)]
)
def test_cooccurrence_memory_is_bounded_with_large_arrays(
    spark, peak_task_mb, right, pairs
):
    single_row_df = spark.range(1).selectExpr(
        "sequence(1L, 2500L) AS x", "sequence(1L, 1200L) AS y"
    )
    assert (
        count_cooccurrences(single_row_df, "x", right).where("rows = 1").count()
        == pairs
    )
    assert peak_task_mb() < 64


def test_with_preceding_values_splits_hot_key(spark, like_a_cluster):
    result_df = with_preceding_values(
        create_bigint_df(spark, "key id", SKEWED_ROWS),
        ["key"],
        ["id"],
        {"was": F.col("id")},
    )
    assert max_partition_fraction(result_df.where("position > 0")) < 0.4


def test_ratings_match_reference_when_leagues_exceed_rows_per_task(spark, tmp_path):
    source = TableFolder(spark, str(write_tables(tmp_path, EdgeCaseSeason(0).tables())))
    ratings_df = manager_ratings(
        source.read(MANAGER), source.read(MANAGER_HISTORY), rows_per_task=2
    )
    assert_same_rows(ratings_df, run_reference_query(tmp_path, "manager_ratings"))


def test_ratings_match_reference_over_full_season(spark, tmp_path):
    tables = {
        MANAGER: [
            {"manager_id": manager, "league_id": manager // 4} for manager in range(9)
        ],
        MANAGER_HISTORY: [
            {"manager_id": manager, "gameweek": week, "points": manager * week % 7}
            for manager in range(9)
            for week in range(manager + 1, SEASON_GAMEWEEKS + 1)
        ],
    }
    ratings_df = QUERIES["manager_ratings"](spark, str(write_tables(tmp_path, tables)))
    assert_same_rows(ratings_df, run_reference_query(tmp_path, "manager_ratings"))


@pytest.mark.parametrize(
    "name",
    [
        "league_standings",
        "free_agents",
        "missing_gameweeks",
        "all_play_records",
        "similar_squads",
    ],
)
def test_plans_have_no_cartesian_products_or_python_udfs(plan_of, name):
    plans = plan_of(name)
    assert "sf0.001" in plans
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plans)


def test_latest_payloads_filters_bodies_before_shuffling_them(plan_of, like_a_cluster):
    (plan,) = (
        step
        for step in plan_of("latest_payloads").split("==\n")
        if "first(body" in step
    )
    pre_shuffle_plan = plan[plan.index("partial_first(body") :].split("\n         +- ")[
        0
    ]
    assert pre_shuffle_plan.count("_responses.parquet") == 5
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)
    assert not re.search(r"\bExchange", pre_shuffle_plan)


@pytest.mark.parametrize("name", ["read_picks", "validate_managers", "season_calendar"])
def test_each_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_squad_totals_prune_columns_and_shuffle_only_partial_sums(plan_of):
    plan = plan_of("squad_totals")
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        "ReadSchema: struct<player_id:bigint,manager_id:bigint,gameweek:bigint>" in plan
    )


def test_trades_preaggregate_unchanged_picks_before_shuffle(spark, like_a_cluster):
    picks_df = create_unchanged_picks(spark, 40)
    managers_df = create_df(
        spark, MANAGER, [{"manager_id": n, "league_id": n // 10} for n in range(40)]
    )
    assert (
        count_shuffled_rows(find_league_trades(picks_df, managers_df))
        < picks_df.count() / 4
    )


def test_table_profiling_preaggregates_picks_by_squad_before_shuffle(
    spark, like_a_cluster
):
    picks_df = create_unchanged_picks(spark, 40)
    assert (
        count_shuffled_rows(profile_tables({PLAYER_ALLOCATION: picks_df}))
        < picks_df.count() / 10
    )


def test_table_profiling_uses_collect_set_only_on_player_id(plan_of):
    assert set(re.findall(r"collect_set\((\w+)", plan_of("table_census"))) == {
        "player_id"
    }


def test_first_page_limit_is_applied_before_shuffle(plan_of):
    assert (
        len(
            re.findall(
                r"WindowGroupLimit .* 10, Partial", plan_of("request_first_pages")
            )
        )
        == 2
    )
