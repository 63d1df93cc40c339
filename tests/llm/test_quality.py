"""Test quality filtering. Failure rates use shrinkage, so blocking a host takes ample evidence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, create_corpus_df
from tests.support import create_bigint_df, collect_sorted
from touchline.llm.quality import BetaPrior, evaluate_quality, quality_signals

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_quality_signals_match_hand_computed_values(spark):
    text = "a b c d\n<é> #\n \na b c d\n \n<é> #\r\nz z z z"
    (signals,) = spark.range(1).select(quality_signals(F.lit(text))).first()
    expected = {"n_words": 16, "word_chars": 20, "n_symbols": 6, "n_dup_lines": 1}
    assert signals.asDict() == expected | {"n_repeat_words": 16}


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark):
    host_counts = {"farm": (150, 50), "blog": (2, 1), None: (30, 1)}
    host_counts |= {f"site{n}": (1 + n % 2, 18) for n in range(60)}
    texts = [
        (text, host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["too short"] * n_failed + [random_text(0, 60)] * n_passed
    ]
    docs = create_corpus_df(
        spark, "documents", [(n, t, None, host) for n, (t, host) in enumerate(texts)]
    )
    by_host = evaluate_quality(docs, F.col("source")).groupBy(
        "source", "host_failure_rate"
    )
    actual = {
        host: (rate, n_kept)
        for host, rate, n_kept in collect_sorted(by_host.agg(F.count_if("kept")))
    }

    assert {host: n_kept for host, (_, n_kept) in actual.items()} == {
        host: 0 if host == "farm" else n_passed
        for host, (_, n_passed) in host_counts.items()
    }
    assert actual["blog"][0] < 0.3 < 0.6 < actual["farm"][0] < 0.75
    assert actual[None][0] is None


def test_keeps_valid_documents_when_all_hosts_have_equally_high_failure_rates(spark):
    rows = [
        (n, random_text(n, 60) if n < 9 else "too short", None, f"site{n % 3}")
        for n in range(90)
    ]
    result_df = evaluate_quality(
        create_corpus_df(spark, "documents", rows), F.col("source")
    )
    assert collect_sorted(result_df.filter("kept"), "doc_id") == [
        (n,) for n in range(9)
    ]


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 80, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    hosts = create_bigint_df(
        spark, "documents failures", [*zip(doc_counts, failures), (10**9, 10**9)]
    )
    prior = BetaPrior.fit(hosts)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize("rows", [[], [(5, 0), (7, 0)], [(1, 1), (1, 0)], [(9, 9)]])
def test_indistinguishable_hosts_produce_strong_prior(spark, rows):
    assert (
        BetaPrior.fit(create_bigint_df(spark, "documents failures", rows)).strength
        == 1000
    )


def test_reports_failed_custom_rules_by_name(spark):
    docs = create_corpus_df(
        spark, "documents", [(1, "$$$ win"), (2, "plain\nplain"), (3, "plain")]
    )
    rules = {"symbols": "n_symbols > n_words", "echo": "n_dup_lines > 0"}
    actual = collect_sorted(
        evaluate_quality(docs, F.col("source"), rules), "doc_id", "failed_rules", "kept"
    )
    assert actual == [(1, ["symbols"], False), (2, ["echo"], False), (3, [], True)]
