"""Tests for decoding, validating and reading API responses. The malformed bodies are synthetic."""

import pytest

from tests.support import (
    create_df,
    land,
    create_bigint_df,
    make_profile_body,
    make_response,
    collect_sorted,
)
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, FIXTURES, LEAGUES, LIVE, PICKS
from touchline.sources.responses import decode, read_valid, read_latest

INVALID_BODIES = {
    **dict.fromkeys([None, "", " \t\r\n"], "empty_body"),
    **dict.fromkeys(
        ["\f", "<html></html>", '"text"', "null", "1", "{", "["], "undecodable"
    ),
}
VALIDATION_CASES = {
    ENTRIES: {
        '{"entry": {"league_set": [null]}, "history": [null, {"rank": [1, "x"]}]}': None,
        '{"entry": {"league_set": [3], "Overall_Points": "x"}, "_malformed": "x"}': None,
        "{}": "no_league",
        '{"entry": {"league_set": []}}': "no_league",
        '{"entry": {"league_set": ["3"]}}': "undecodable",
        '{"entry": {"league_set": [3], "id": 1.5}}': "undecodable",
        '{"entry": {"league_set": [3], "id": 9223372036854775808}}': "undecodable",
        '{"entry": {"league_set": [3]}, "history": [{"entry": true}]}': "undecodable",
        "{'entry': {'league_set': [3]}}": "undecodable",
    },
    LEAGUES: {
        "{}": None,
        '{"league": {"draft_dt": null}, "league_entries": [null, {}]}': None,
        '{"league": {"draft_dt": "2025-08-01T10:00:00+02:00"}}': None,
        '{"league": {"draft_dt": "2025-08-01"}}': "undecodable",
        '{"league": {"draft_dt": 1754042400}}': "undecodable",
        '{"league_entries": [{}, {"joined_time": ""}]}': "undecodable",
        '{"league": {"closed": "true"}}': "undecodable",
    },
    PICKS: {
        '{"picks": null, "subs": [1, "x", {"a": []}, null]}': None,
        '{"picks": [{"element": ""}]}': "undecodable",
        '{"picks": [1]}': "undecodable",
        '{"subs": "none"}': "undecodable",
        '{"unknown": NaN}': "undecodable",
        '[{"picks": []}]': "undecodable",
    },
    FIXTURES: {
        "[]": None,
        ' [null, {"stats": [{"a": ["anything"]}]}]\n': None,
        '[{"event": "1"}]': "undecodable",
        '[{"stats": [{"h": [{"value": "1"}]}]}, {}]': "undecodable",
        '[{"kickoff_time": "noon"}]': "undecodable",
        '[{"event": 1}': "undecodable",
    },
    LIVE: {
        '{"elements": [{"id": 1, "stats": {"threat": "1.5"}}]}': None,
        '{"elements": [{"explain": [{"stats": [{"points": "2"}]}]}]}': "undecodable",
    },
}


@pytest.mark.parametrize(
    "resource", VALIDATION_CASES, ids=lambda resource: resource.name
)
def test_bodies_are_validated_against_schema(spark, resource):
    expected = INVALID_BODIES | VALIDATION_CASES[resource]
    responses_df = create_df(
        spark,
        resource.table,
        [make_response(seq, body) for seq, body in enumerate(expected)],
    )
    assert (
        dict(collect_sorted(decode(responses_df, resource).select("body", "reason")))
        == expected
    )


def test_http_status_is_validated_before_body(spark):
    responses = [(1, None, "{}"), (2, 503, "{}"), (3, 404, "")]
    rows = [make_response(seq, body, status=status) for seq, status, body in responses]
    decoded_df = decode(create_df(spark, PICKS.table, rows), PICKS).select(
        "seq", "reason"
    )
    assert collect_sorted(decoded_df) == [
        (1, "no_answer"),
        (2, "http_error"),
        (3, "http_error"),
    ]


def test_latest_valid_response_is_selected_by_fetch_time_then_seq(spark, tmp_path):
    rows = [
        make_response(1, make_profile_body([20, 10]), second=5, manager_id=1),
        make_response(2, make_profile_body([]), second=9, manager_id=1),
        make_response(3, make_profile_body([30]), second=1, manager_id=1),
        make_response(5, make_profile_body([50]), second=1, manager_id=2),
        make_response(4, make_profile_body([40]), second=1, manager_id=2),
        make_response(6, make_profile_body([60]), manager_id=3, status=500),
    ]
    land(tmp_path, ENTRIES.table, rows * 2)
    latest_df = read_latest(TableFolder(spark, str(tmp_path)), ENTRIES)
    assert collect_sorted(latest_df, "manager_id", "first_league") == [(1, 20), (2, 50)]


@pytest.mark.parametrize("limit", [1, 2])
def test_reads_only_requested_keys_regardless_of_broadcast_limit(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("touchline.sources.responses.MAX_BROADCAST_KEYS", limit)
    land(
        tmp_path,
        ENTRIES.table,
        [make_response(m, make_profile_body([9]), manager_id=m) for m in (1, 2, 3)],
    )
    keys_df = create_bigint_df(spark, "manager_id", [(1,), (3,), (3,)])
    result_df = read_valid(TableFolder(spark, str(tmp_path)), ENTRIES, needed=keys_df)
    assert [row[0] for row in collect_sorted(result_df, "manager_id")] == [1, 3]
