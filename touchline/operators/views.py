"""Sort, search and paginate standings. Views add `display_rank` without changing other values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import union_by_name
from touchline.operators.ordering import (
    with_row_number,
    with_group_row_number,
    top_n_per_group,
)
from touchline.operators.ranking import standings_order
from touchline.operators.skew import salted_join
from touchline.operators.standings import filter_complete_rows, build_request_standings
from touchline.schemas import STANDINGS
from touchline.session import materialize

VIEW_COLUMNS = STANDINGS.columns[STANDINGS.columns.index("pos") + 1 :]
DEFAULT_SORT = "league_name"
PAGE_SIZE = 10

_SHALLOW_PAGE_MAX_ROWS = 10_000


def _view_order(column: str = DEFAULT_SORT, descending: bool = False) -> list[Column]:
    if column not in VIEW_COLUMNS:
        raise ValueError(
            f"Cannot sort by {column!r}; choose one of {', '.join(VIEW_COLUMNS)}"
        )
    return [F.desc(column) if descending else F.asc(column), *standings_order()]


def sort(
    standings: DataFrame, column: str = DEFAULT_SORT, descending: bool = False
) -> DataFrame:
    """Number rows by `column`, treating nulls as lowest and breaking ties by standings order."""
    numbered = with_row_number(
        standings, _view_order(column, descending), "display_rank"
    )
    return numbered.select("display_rank", *standings.columns)


def matching(standings: DataFrame, query: str) -> DataFrame:
    """Return rows where every term in `query` appears in some view column, ignoring case."""
    searchable_text = F.lower(F.concat_ws(" ", *VIEW_COLUMNS))
    for term in query.split():
        standings = standings.filter(searchable_text.contains(F.lower(F.lit(term))))
    return standings


def page(
    standings: DataFrame,
    page_number: int,
    size: int = PAGE_SIZE,
    column: str = DEFAULT_SORT,
    descending: bool = False,
) -> DataFrame:
    """Return one page (1-based) of the sorted standings. Early pages avoid a full sort."""
    if page_number < 1 or size < 1:
        raise ValueError("The page number and the page size must be at least 1")
    last_rank = page_number * size
    if last_rank <= _SHALLOW_PAGE_MAX_ROWS:
        standings = standings.orderBy(*_view_order(column, descending)).limit(last_rank)
    is_on_page = F.col("display_rank").between(last_rank - size + 1, last_rank)
    return sort(standings, column, descending).filter(is_on_page)


def get_first_pages(
    standings: DataFrame, request_leagues: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of each request's standings in the default sort order.

    Only rows on their own league's first page can qualify, so each league is limited before the
    join. This avoids replicating a large league in full for every request that includes it.
    """
    sort_order = _view_order()
    league_pages = top_n_per_group(
        filter_complete_rows(standings), "league_id", sort_order, size, "place"
    )
    candidates = build_request_standings(standings, request_leagues, shown=league_pages)
    pages = top_n_per_group(candidates, "request_id", sort_order, size, "display_rank")
    return pages.select("request_id", "display_rank", *STANDINGS.columns)


def search_and_paginate(
    standings: DataFrame,
    request_leagues: DataFrame,
    query: str = "",
    column: str = DEFAULT_SORT,
    descending: bool = False,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Search, sort and paginate each request's standings, with the match count in `hits`.

    `table_rows` is the request's row count before the search, computed from its league sizes.
    """
    if size < 1:
        raise ValueError("The page size must be at least 1")
    sort_order = _view_order(column, descending)
    league_sizes = filter_complete_rows(standings).groupBy("league_id").count()
    request_league_sizes = salted_join(request_leagues, league_sizes, "league_id")
    table_sizes = materialize(
        request_league_sizes.groupBy("request_id").agg(
            F.sum("count").alias("table_rows")
        )
    )

    hits = matching(build_request_standings(standings, request_leagues), query)
    numbered = with_group_row_number(
        hits.join(table_sizes, "request_id"), "request_id", sort_order, "number"
    )
    return numbered.selectExpr(
        "request_id",
        f"(number - 1) DIV {size:d} + 1 AS page",
        "number AS display_rank",
        "group_size AS hits",
        "table_rows",
        *STANDINGS.columns,
    )


def build_answer_lines(request_standings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add `status` and a 1-based `line` per request. Requests with no rows get a single line 0."""
    rows = request_standings.join(statuses, "request_id")
    lines = materialize(
        with_group_row_number(rows, "request_id", standings_order(), "line").drop(
            "group_size"
        )
    )
    empty_requests = statuses.join(lines.filter("line = 1"), "request_id", "left_anti")
    return union_by_name([lines, empty_requests.withColumn("line", F.lit(0))])
