"""Small test corpora. All texts, pages and URLs are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two Words",
    "x y z x y z",
    "It's 2024, we'll pay $1,000.50 <b>now</b> & they'RE  done!!  ",
    "ΟΔΟΣ İstanbul ǅ ẞ Straße ﬁn e\u0301 J\u030c \u1100\u1161 Привет, МИР — «да»",
    "no\u00a0break\u2003em \u0085 next\u2028line \x1c\x1f \u00a0 \u3000wide soft\u00adhyphen ½²",
    "日本語の文章です。中文，没有空格、😀😀 👩‍👩‍👧 \U0001d518",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "nul\0byte \x7f del \\ back `tick` 'quote' \"double\"",
    "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
]


def random_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate `num_words` random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubcdfgklmnrstéü", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[n : n + words_per_line])
        for n in range(0, num_words, words_per_line)
    )


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_corpus(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> Path:
    """Write each corpus table as three Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        rows = list(tables.get(name, ()))
        for n in range(3):
            pq.write_table(
                table(name, rows[n::3]), output_dir / f"{name}.parquet/part-{n}.parquet"
            )
    return output_dir


def build_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with duplicates, shared lines and passages, and benchmark contamination.

    Includes every edge-case text and uses sparse, signed ids.
    """
    footer = random_text(100, 12)
    passage = random_text(101, 60)
    benchmark_text = random_text(102, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 30 + 9 * seed) for seed in range(12)),
        *(f"{random_text(seed, 60)}\n{footer}" for seed in range(20, 24)),
        f" \t{footer.upper()}\r\n{random_text(24, 60)}\n{footer}\n\n{footer}",
        f"{footer}\n\v{footer.capitalize()} ",
        *(
            f"{random_text(seed, 40)} {passage} {random_text(-seed - 50, 7)}"
            for seed in range(30, 33)
        ),
        *[random_text(40, 300)] * 3,
        random_text(40, 300) + " and more",
        random_text(40, 300).title(),
        f"{random_text(41, 70)} ({benchmark_text.replace(' ', ', ')}) {random_text(42, 9)} Two-words",
        " ".join(benchmark_text.split()[3:12]),
        "spam and eggs " * 40,
        "\n".join([random_text(43, 3)] * 30),
        random_text(44, 30_000) + f"\n{footer}\n{passage} {benchmark_text}",
        " ".join(text or "" for text in EDGE_CASE_TEXTS) * 3,
    ]
    ids = [(-1) ** n * (n << 33) + n for n in range(len(texts))]
    sources = ["big", "Big", "big", None, "", "small"]
    urls = [
        *(
            None,
            "",
            "no scheme",
            "://",
            "http://net",
            "http://net/",
            "http://internet/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/a?b#c",
            "https://example.net/EN/",
            "https://example.net/en",
        ),
        *(
            "x://a.example.com/de/#/",
            "http://example.com?/de/",
            "http://example.com:80/de/",
        ),
        *(
            "http://Ä.org/fr/é",
            "a/b://x.net/y://z",
            "http://a..net/\r\nWARC-Type: x",
            "f://.net/",
        ),
    ]
    pages = [(ids[n], urls[n % len(urls)], text) for n, text in enumerate(texts)]
    return {
        "documents": [
            (ids[n], text, None, sources[n % len(sources)], len(text or ""))
            for n, text in enumerate(texts)
        ],
        "pages": pages,
        "benchmark": [
            *(
                (10, benchmark_text),
                (9, benchmark_text),
                (10, benchmark_text),
                (2, " ".join(benchmark_text.split()[5:20])),
            ),
            *(
                (3, "two WORDS!"),
                (4, None),
                (5, "..."),
                (6, random_text(103, 40)),
                (7, "😀😀"),
            ),
        ],
    }
