"""Tests that line, substring and SimHash deduplication are correct regardless of partitioning."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import build_edge_case_corpus, random_text, create_corpus_df
from tests.support import create_bigint_df, collect_sorted
from touchline.llm.line_dedup import dedup_lines, line_hashes
from touchline.llm.parcels import Route, unpack
from touchline.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
)
from touchline.llm.substring_dedup import dedup_substrings, rolling_hashes

pytestmark = pytest.mark.usefixtures("side_by_side")

FOOTER = "This made-up footer is long enough to count as boilerplate."


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session that spreads even small inputs across all shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("holders", [4, 5, 200])
def test_shared_line_is_counted_and_deduplicated_across_partitions(many_tasks, holders):
    rows = [(n, f"{FOOTER}\nshort\n  {FOOTER.upper()}") for n in range(holders)]
    actual = collect_sorted(
        dedup_lines(create_corpus_df(many_tasks, "documents", rows)),
        "doc_id",
        "kept_text",
    )
    assert actual == [
        (n, "\n".join(lines))
        for n, lines in brute_force.deduplicate_lines(rows).items()
    ]
    assert sum(text != "short" for _, text in actual) == (holders if holders < 5 else 1)


def test_line_hashes_are_emitted_once_for_duplicate_rows(many_tasks):
    docs = create_corpus_df(
        many_tasks, "documents", [(0, FOOTER)] * 300 + [(1, FOOTER)]
    ).repartition(6)
    assert collect_sorted(line_hashes(docs), "id", "position") == [(0, 0), (1, 0)]
    actual = collect_sorted(dedup_lines(docs, min_documents=2), "doc_id", "n_dropped")
    assert actual == [(0, 1)] * 300 + [(1, 0)]


def test_keep_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [
        FOOTER if n in (0, 63, 64 * 900 + 2) else f"line {n}" for n in range(60_000)
    ]
    docs = create_corpus_df(spark, "documents", [(1, "\n".join(lines)), (2, FOOTER)])
    (_, bitmap, text), (_, unchanged_doc_bitmap, _) = collect_sorted(
        dedup_lines(docs, min_documents=2), "doc_id", "keep_bitmap", "kept_text"
    )
    assert bitmap == [{"skip": 0, "bits": 2**63 - 2}, {"skip": 899, "bits": ~4}]
    assert unchanged_doc_bitmap == []
    assert text.split("\n") == [line for line in lines if line != FOOTER]


def test_rolling_hashes_match_direct_polynomial_hashes():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    windows = brute_force.windows(values.tolist(), 7)
    expected = [
        sum(value * 12345**n for n, value in enumerate(w)) % 2**64 for w in windows
    ]
    assert rolling_hashes(values, 7, 12345).tolist() == expected
    assert rolling_hashes(values, 31, 12345).tolist() == []


def test_packed_records_round_trip():
    records = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 500))
    route = Route.to_groups(20, max_fan_out=5)
    digits = route.digit(records[0], 1)
    batches = route.parcels(records, 7, digits)
    assert (route, sorted(batches)) == (Route(5, 2), [10, 11, 12, 13, 14])
    assert np.array_equal(unpack([batches[12]], 3), records[:, digits == 2])


@pytest.mark.parametrize("max_fan_out", [3, 1024])
def test_removed_intervals_are_maximal_for_any_fan_out(many_tasks, max_fan_out):
    rows = build_edge_case_corpus()["documents"]
    docs = create_corpus_df(many_tasks, "documents", rows).repartition(5)
    result_df = dedup_substrings(
        docs, window=5, group_bytes=12_000, max_fan_out=max_fan_out
    )
    expected = brute_force.find_duplicate_word_positions(rows, 5)
    for doc_id, removed in collect_sorted(result_df, "doc_id", "removed"):
        bounds = [bound for interval in removed for bound in interval.values()]
        assert bounds == sorted(set(bounds))
        assert {
            n for interval in removed for n in range(*interval.values())
        } == expected[doc_id]


def test_duplicate_rows_across_partitions_drop_only_internal_repeats(many_tasks):
    docs = create_corpus_df(
        many_tasks, "documents", [(1, "a b c x a b c")] * 300
    ).repartition(6)
    result_df = dedup_substrings(docs, window=3, group_bytes=1000, max_fan_out=2)
    assert (
        collect_sorted(result_df, "kept_text", "n_removed") == [("a b c x ", 3)] * 300
    )


def test_substring_dedup_preserves_whitespace(spark):
    texts = ["a b c", "\tx\n\na  b\nc y\r\nz a b c", None]
    docs = create_corpus_df(spark, "documents", enumerate(texts, start=1))
    actual = collect_sorted(
        dedup_substrings(docs, window=3), "doc_id", "kept_text", "n_removed"
    )
    assert actual == [(1, "a b c", 0), (2, "\tx\n\ny\r\nz ", 6), (3, None, 0)]


@pytest.mark.parametrize(
    ("distance", "joined", "largest"),
    [(2, 16, 4096), (2, 2, 12), (3, 1000, 1000), (0, 1, 1)],
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, joined, largest
):
    rng, fingerprints = random.Random(distance), {0, -1, -(2**63)}
    for centre in (rng.randrange(-(2**63), 2**63) for _ in range(3)):
        bit_masks = [*(1 << bit for bit in rng.sample(range(63), 19)), -(2**63)]
        fingerprints |= {
            centre ^ sum(rng.sample(bit_masks, rng.randint(0, 6))) for _ in range(150)
        }
    fingerprints_df = create_bigint_df(
        spark, "fingerprint", [(value,) for value in fingerprints]
    )
    edges = collect_sorted(
        find_near_duplicate_edges(fingerprints_df, distance, joined, largest)
    )
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)

    labels = {value: value for value in fingerprints}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert labels == brute_force.connected_components(
        {value: value for value in fingerprints}, distance
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = random_text(1, 2000)
    other_text = random_text(2, 100)
    rows = [(None, text), (4, text, "fr"), (4, text, "de"), (7, f"{text} .")]
    rows += [(None, other_text), (None, other_text), (5, None), (6, " ")]
    docs = create_corpus_df(spark, "documents", rows).withColumns(
        {"key": F.lit(0), "copy": F.lit(2)}
    )
    clusters = collect_sorted(near_duplicates(docs), "component_id", "doc_id")
    assert clusters == [(None, None)] * 2 + [
        (4, None),
        (4, 4),
        (4, 4),
        (4, 7),
        (5, 5),
        (5, 6),
    ]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "lang") == [
        (None, None),
        (4, "de"),
        (5, None),
    ]
