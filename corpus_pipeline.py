"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
accepts an empty DataFrame.

    python corpus_pipeline.py DATA OUTPUT [--stages FOLDER]
"""

import argparse
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import find_contamination
from touchline.llm.line_dedup import dedup_lines
from touchline.llm.quality import evaluate_quality
from touchline.llm.queries import read_table, round_trip_documents
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.stages import StageCheckpoints
from touchline.session import build_session, materialize, temporary_steps
from touchline.sources.files import HadoopFileSystem


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and copy all columns to a `row` struct it cannot overwrite."""
    return docs.select("doc_id", "text", *columns, F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or repetitive, or whose source mostly fails those rules.

    Null and empty texts count as too short. Documents without a source are evaluated individually,
    and duplicate rows are either all kept or all dropped.
    """
    quality_df = evaluate_quality(
        _select_with_row_struct(docs, "source"), F.col("source")
    )
    return quality_df.filter("kept").select("row.*")


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents from all but one of them, and update `n_chars`.

    No rows are dropped, even if their text becomes empty. Rows with no removed lines, including
    null texts, are unchanged. Duplicate rows have the same lines removed.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated_df = dedup_lines(docs.select("doc_id", "text", metadata))
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped") > 0, F.length("kept_text"))
        row = row.withField("n_chars", length.otherwise(F.col("row.n_chars")))
    return deduplicated_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of SimHash near-duplicates.

    Duplicate rows belong to the same cluster. All null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    contamination_df = find_contamination(
        _select_with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("NOT contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes.

    Null and empty texts produce no tokens.
    """
    return round_trip_documents(docs, with_ids=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and result, reusing any checkpoints in `checkpoint_dir`."""
    checkpoints = StageCheckpoints(spark, checkpoint_dir, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.result(name, partial(stage, spark, docs, sf_dir))
        yield name, docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--stages", help="a folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if HadoopFileSystem(spark).exists(args.output):
        parser.error(f"{args.output} exists already")
    with temporary_steps(spark):
        if args.stages:
            for name, docs in run_pipeline(spark, args.data, args.stages):
                print(f"{name}: {docs.count()} documents", flush=True)
        else:
            docs = run(spark, args.data)
        docs.write.parquet(args.output)


if __name__ == "__main__":
    main()
