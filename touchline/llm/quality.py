"""Document quality rules, and host-level blocking based on each host's failure rate.

Three failures out of four is weak evidence about a host, while 3,000 out of 4,000 is strong. Each
host's failure rate is therefore shrunk towards a beta prior fitted to all hosts.

Only built-in Spark functions are used. Signals are computed per row, and only per-host counts are
aggregated.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import (
    WORD_PATTERN,
    to_valid_utf8,
    join_results,
    evaluate_once,
    document_key,
    split_lines,
    document_text,
    split_words,
)
from touchline.operators.skew import salted_join
from touchline.session import materialize

# Each rule is a SQL predicate over the quality signals that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}

# The characters that count as symbols.
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Minimum and maximum prior strength, as a pseudo-count of documents. The upper bound lets a large
# host's observed rate outweigh the prior even if all other hosts have similar rates.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial to per-host `failures` and `documents` by the method of moments.

        Hosts are weighted equally, so a very large one cannot dominate the prior. Between-host
        variance is estimated as the variance of the rates in excess of sampling noise.
        """
        rate = F.col("failures") / F.col("documents")
        moments = (F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents")))
        mean, variance, noise = host_stats.agg(
            *(F.round(moment, 10) for moment in moments)
        ).first()
        min_strength, max_strength = PRIOR_STRENGTHS
        if not variance or mean in (0, 1) or noise == 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_quality(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, str] = BASE_RULES,
    min_relative_pass_rate: float = 0.5,
) -> DataFrame:
    """Add the `quality_signals` fields, each document's failed rules, and its host's verdict.

    `failed_rules` lists the rule names, and `base_failed` is true if there are any. A host is
    `host_blocked` if the pass rate implied by its shrunk `host_failure_rate` is below
    `min_relative_pass_rate` times the mean host pass rate, so a uniformly low-quality corpus blocks
    no hosts. A document is `kept` if it fails no rule and its host is not blocked. For a table of
    URLs, derive `host` with `urls.url_host`.

    Null text has no words, and long text is not truncated. Hosts are compared case-insensitively.
    A document with a null or empty host has no host rate and is evaluated on the rules alone.
    Duplicate rows count once for their host. See `documents` for null or duplicate ids and for
    column name collisions.
    """
    host = F.lower(to_valid_utf8(host))
    key = F.struct(document_key().alias("document"), host.alias("host"))
    failed_rules = F.array(
        *(F.when(F.expr(predicate), name) for name, predicate in rules.items())
    )
    doc_signals = materialize(
        docs.select(
            key.alias("key"), F.inline(F.array(quality_signals(document_text())))
        )
        .distinct()
        .withColumn("failed_rules", F.array_compact(failed_rules.cast("array<string>")))
        .withColumns(
            {"base_failed": F.size("failed_rules") > 0, "host": F.col("key.host")}
        )
    )
    host_stats = materialize(
        doc_signals.filter("host != ''")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
        )
    )
    prior = BetaPrior.fit(host_stats)
    failure_rate = prior.shrink(F.col("failures"), F.col("documents"))
    host_rates = host_stats.select("host", failure_rate.alias("host_failure_rate"))
    with_host_rates = salted_join(doc_signals, host_rates, "host", "left").drop("host")

    max_failure_rate = 1 - min_relative_pass_rate * (1 - prior.mean)
    is_blocked = F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False))
    verdicts = {"host_blocked": is_blocked, "kept": ~F.col("base_failed") & ~is_blocked}
    return join_results(docs, key, with_host_rates.withColumns(verdicts))


def quality_signals(text: Column) -> Column:
    """Return a struct of the signals used by the quality rules.

    `n_words` counts words delimited by ASCII whitespace, `word_chars` their code points and
    `n_symbols` the symbols. `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words covered by any trigram that occurs more than once.
    """
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = evaluate_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

    def compute_signals(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_covered_words(_repeated_window_starts(words)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return evaluate_once(split_words(text), compute_signals)


def _repeated_window_starts(words: Column) -> Column:
    """Return the zero-based start positions of word windows that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each window's hash and start are first
    packed into one integer and sorted. Only windows that share a hash are then compared as text.
    """

    def window_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_window(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window_words(start)), 32).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_words(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _find_duplicate_items(
        F.transform(starts, pack_window), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicate_items(
        F.transform(candidates, unpack_window), lambda window: window["words"]
    )
    return F.when(F.size(words) > REPEAT_WINDOW, duplicates["start"]).otherwise(
        F.array()
    )


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` is not unique. Items must sort primarily by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return evaluate_once(F.sort_array(items), filter_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given start positions."""

    def count_new_words(sorted_starts: Column) -> Column:
        return F.transform(
            sorted_starts,
            lambda start, i: F.least(
                start - F.get(sorted_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )

    return F.aggregate(
        evaluate_once(F.sort_array(starts), count_new_words),
        F.lit(0),
        lambda acc, x: acc + x,
    )
