"""Detect benchmark contamination in documents by n-gram matching.

Text is normalised to words: sequences of ASCII letters, digits and non-ASCII characters, with ASCII
letters lowercased. The word n-grams of the benchmark items are compiled into an Aho-Corasick
automaton, which finds all matches in a single pass over a document without shuffling the corpus.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import (
    to_valid_utf8,
    ascii_lower,
    join_results,
    document_key,
    unique_column_name,
    document_text,
    with_struct_fields,
)
from touchline.llm.intervals import merge_intervals
from touchline.llm.workers import configure_executors
from touchline.operators.frames import union_by_name
from touchline.session import materialize

WINDOW_WORDS = 10

# An automaton uses about 40 bytes of memory per pattern byte in each worker.
AUTOMATON_BYTES = 8 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = (
    f"array<struct<{', '.join(f'{field}: bigint' for field in _SPAN_FIELDS)}>>"
)
_MATCHES_TYPE = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_TYPE}>"
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with the spans and item ids of benchmark n-grams in its `text`.

    `benchmark_df` has an `item_id` and the text columns in `fields`, such as a question and an
    answer. A field shorter than `window` words yields a single n-gram, and one that is null or has
    no words yields none. Numeric fields are cast to strings.

    `n_words` is the document's word count, `n_hit` is the number of words covered by a match, and
    `contaminated` is true if `n_hit` is positive. `item_ids` lists the matched items as sorted
    strings. `spans` holds the merged ranges of matched words, both as word offsets
    [`first_word`, `end_word`) and as code point offsets for `text[start:end]`.

    If the patterns exceed `automaton_bytes` in total, they are hash-partitioned across several
    automata, with one pass per automaton. This does not affect the result.

    Null or empty text has no words, and long text is scanned in full. Duplicate items count once.
    An item with a null id still matches but is omitted from `item_ids`. Each row's result depends
    only on its text, and the output columns replace any of the same name.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    ngrams_df = materialize(_build_ngram_patterns(benchmark_df, fields, window))
    pattern_bytes = ngrams_df.agg(F.sum(F.octet_length("pattern"))).first()[0] or 1
    num_passes = -(-pattern_bytes // automaton_bytes)
    assigned_pass = F.pmod(F.xxhash64("pattern", "item_id"), num_passes)

    def scan(pass_index: int, prior_col: str | None = None) -> Column:
        patterns = spark.sparkContext.broadcast(
            ngrams_df.filter(assigned_pass == pass_index).toArrow()
        )
        return _scan(
            patterns, F.col(prior_col) if prior_col else F.lit(None).cast(_MATCHES_TYPE)
        )

    if num_passes == 1:
        result_df = with_struct_fields(docs, scan(0))
    else:
        temp_col = unique_column_name(docs, "earlier")
        prior_df = _aggregate_matches(
            [_find_matched_documents(docs, scan(i)) for i in range(1, num_passes)],
            temp_col,
        )
        result_df = with_struct_fields(
            join_results(docs, document_key(), prior_df), scan(0, temp_col)
        ).drop(temp_col)
    return result_df.withColumn("contaminated", F.col("n_hit") > 0)


def _build_ngram_patterns(
    benchmark_df: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return distinct (`pattern`, `item_id`) rows, space-padding patterns to match whole words."""
    texts_df = benchmark_df.select(
        F.make_valid_utf8(F.col("item_id").cast("string")).alias("item_id"),
        F.explode(F.array(*(to_valid_utf8(F.col(name)) for name in fields))).alias(
            "field"
        ),
    )
    words = F.regexp_extract_all(ascii_lower(F.col("field")), F.lit(_WORD_PATTERN), 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    patterns = F.transform(
        ngrams, lambda ngram: F.concat_ws(" ", F.lit(""), ngram, F.lit(""))
    )
    words_df = texts_df.select("item_id", words.alias("words")).filter(
        "size(words) > 0"
    )
    return words_df.select(F.explode(patterns).alias("pattern"), "item_id").distinct()


def _find_matched_documents(docs: DataFrame, matches: Column) -> DataFrame:
    """Return one pass's results for documents with a match, deduplicated by document key."""
    matches_df = docs.select(document_key().alias("key"), F.inline(F.array(matches)))
    return materialize(matches_df.filter("n_hit > 0").dropDuplicates(["key"]))


def _aggregate_matches(match_dfs: Sequence[DataFrame], output_col: str) -> DataFrame:
    """Collect the item ids and unmerged spans from all passes into one struct per document."""
    arrays = (
        F.flatten(F.collect_list(field)).alias(field) for field in ("item_ids", "spans")
    )
    return (
        union_by_name(match_dfs).groupBy("key").agg(F.struct(*arrays).alias(output_col))
    )


def _scan(windows: Broadcast, prior_matches: Column) -> Column:
    @F.arrow_udf(_MATCHES_TYPE)
    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        automaton = _build_automaton(windows)
        pairs = zip(texts, prior_results)
        results = [
            _scan_text(automaton, text.as_py(), prior.as_py()) for text, prior in pairs
        ]
        return pa.array(results, _MATCHES_ARROW_TYPE)

    return scan(document_text(), prior_matches)


@lru_cache(maxsize=1)
def _build_automaton(windows: Broadcast) -> ahocorasick.Automaton:
    """Build an automaton mapping patterns (one char per UTF-8 byte) to (word count, item ids)."""
    ids_by_pattern = defaultdict(list)
    for pattern, item_id in zip(*windows.value.to_pydict().values()):
        ids_by_pattern[pattern].append(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        payload = (pattern.count(" ") - 1, frozenset(item_ids) - {None})
        automaton.add_word(pattern.encode().decode("latin-1"), payload)
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, text: str, prior_matches: dict[str, Any] | None
) -> dict[str, Any]:
    """Scan one text, and merge the matches with those of earlier passes."""
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    normalised = b" %b " % b" ".join(words)
    matches = (
        list(automaton.iter(normalised.decode("latin-1"))) if len(automaton) else []
    )
    if not matches and not prior_matches:
        return {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}

    # Convert to word offsets: a match ends on its trailing space, and space n precedes word n.
    space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" "))
    ends = np.searchsorted(
        space_offsets, [end_offset for end_offset, _ in matches]
    ).tolist()
    ranges = [(end - length, end) for end, (_, (length, _)) in zip(ends, matches)]
    item_ids = set().union(*{ids for _, (_, ids) in matches})
    if prior_matches:
        ranges += [
            (span["first_word"], span["end_word"]) for span in prior_matches["spans"]
        ]
        item_ids.update(prior_matches["item_ids"])

    starts, ends = merge_intervals(*np.array(ranges).T)
    word_spans = np.fromiter(
        (word.span() for word in re.finditer(_WORD_PATTERN, text)), (np.int64, 2)
    )
    spans = np.column_stack(
        [starts, ends, word_spans[starts, 0], word_spans[ends - 1, 1]]
    )
    return {
        "n_words": len(words),
        "n_hit": int((ends - starts).sum()),
        "item_ids": sorted(item_ids),
        "spans": [dict(zip(_SPAN_FIELDS, span)) for span in spans.tolist()],
    }
