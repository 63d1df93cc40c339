"""Contract tests for document operators: duplicate rows, null or shared ids, column collisions."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, create_corpus_df
from tests.support import collect_sorted
from touchline.llm.byte_bpe import encode_documents
from touchline.llm.decontamination import find_contamination
from touchline.llm.line_dedup import dedup_lines
from touchline.llm.quality import evaluate_quality
from touchline.llm.queries import RANK_FILE, WORD_TOKENIZER
from touchline.llm.simhash import near_duplicates
from touchline.llm.substring_dedup import dedup_substrings
from touchline.llm.token_counts import count_tokens
from touchline.llm.workers import vocabulary_path

pytestmark = pytest.mark.usefixtures("side_by_side")

SHARED_PASSAGE = random_text(0, 30)
ROWS = [
    (n, f"{random_text(n + 1, 48)}\n{SHARED_PASSAGE}", "en", "site") for n in range(4)
]


def contamination(docs):
    return find_contamination(
        docs, create_corpus_df(docs.sparkSession, "benchmark", [(1, SHARED_PASSAGE)])
    )


OPERATORS = {
    "byte_bpe": lambda docs: encode_documents(docs, vocabulary_path(RANK_FILE)),
    "token_counts": lambda docs: count_tokens(docs, vocabulary_path(WORD_TOKENIZER)),
    "contamination": contamination,
    "quality": lambda docs: evaluate_quality(docs, F.col("source")),
    "lines": partial(dedup_lines, min_documents=3),
    "substrings": dedup_substrings,
    "simhash": near_duplicates,
}


def collect_as_strings(df, columns):
    return collect_sorted(
        df.select(*(F.col(f"`{name}`").cast("string") for name in columns))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicate_rows_and_column_collisions_do_not_affect_results(spark, name):
    baseline_df = OPERATORS[name](create_corpus_df(spark, "documents", ROWS))
    expected = collect_as_strings(baseline_df, baseline_df.columns)

    extra_columns = [
        "key",
        "FIELDS",
        "id",
        "variant",
        "earlier",
        "id_is_shared",
        "hash",
        "a.b",
    ]
    input_df = create_corpus_df(spark, "documents", ROWS * 3)
    input_df = input_df.withColumns(
        {column: F.lit("x") for column in baseline_df.columns[5:] + extra_columns}
    )
    actual = collect_as_strings(
        OPERATORS[name](input_df), baseline_df.columns + extra_columns
    )
    assert actual == [
        (*row, *"x" * len(extra_columns)) for row in expected for _ in range(3)
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_with_null_or_shared_ids_are_distinct_documents(spark, name):
    texts = [text for _, text, *_ in ROWS] + [
        random_text(8, 70),
        random_text(9, 20),
        None,
    ]
    unique_ids_df, nonunique_ids_df = (
        OPERATORS[name](create_corpus_df(spark, "documents", zip(ids, texts))).drop(
            "doc_id", "component_id"
        )
        for ids in (range(7), [None, 1, 2, 3, 3, None, 1])
    )
    assert collect_as_strings(
        nonunique_ids_df, nonunique_ids_df.columns
    ) == collect_as_strings(unique_ids_df, nonunique_ids_df.columns)
