"""Tests for locating benchmark contamination in the original text. All items are synthetic."""

import pytest

from tests.llm.corpus import build_edge_case_corpus, create_corpus_df
from tests.support import collect_sorted
from touchline.llm.decontamination import find_contamination

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_span_offsets_refer_to_original_text(spark):
    items = [
        ("q1", "Which river runs through Köln?", "the Rhine"),
        ("q2", "Name a prime", None),
        (None, None, "anonymous answer"),
    ]
    benchmark = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    texts = [
        "😀 é: WHICH  river -- runs\nthrough Köln?! Well, ... The (Rhine).",
        "bathe Rhine, the Rhineland, through Köln? the",
        "an Anonymous answer",
    ]
    docs = create_corpus_df(spark, "documents", enumerate(texts))
    result_df = find_contamination(docs, benchmark, ["question", "answer"], window=3)
    rows = collect_sorted(result_df, "doc_id", "text", "spans", "item_ids", "n_hit")
    assert [
        ([text[span["start"] : span["end"]] for span in spans], item_ids, n_hit)
        for _, text, spans, item_ids, n_hit in rows
    ] == [
        (["WHICH  river -- runs\nthrough Köln", "The (Rhine"], ["q1"], 7),
        ([], [], 0),
        (["Anonymous answer"], [], 2),
    ]


def test_multi_pass_scan_matches_single_automaton(spark):
    tables = build_edge_case_corpus()
    docs = create_corpus_df(spark, "documents", tables["documents"] * 2)
    benchmark = create_corpus_df(spark, "benchmark", tables["benchmark"])
    multi_pass_df = find_contamination(docs, benchmark, automaton_bytes=2000)
    assert collect_sorted(multi_pass_df) == collect_sorted(
        find_contamination(docs, benchmark)
    )


def test_empty_benchmark_flags_no_documents(spark):
    docs = create_corpus_df(spark, "documents", [(1, "some words")])
    result_df = find_contamination(docs, create_corpus_df(spark, "benchmark", []))
    assert collect_sorted(result_df, "n_words", "contaminated") == [(2, False)]
