"""Tests that the pipeline matches the brute-force reference stages applied in sequence."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    build_edge_case_corpus,
    random_text,
    create_corpus_df,
    write_corpus,
)
from tests.support import collect_sorted
from touchline.llm.stages import StageCheckpoints
from touchline.session import materialize

pytestmark = pytest.mark.usefixtures("side_by_side")


def expected_pipeline_output(documents, benchmark):
    passing_ids = {
        doc_id
        for doc_id, *_, passed in brute_force.quality_verdicts(documents)
        if passed
    }
    lines_by_doc = brute_force.deduplicate_lines(
        [row for row in documents if row[0] in passing_ids]
    )
    deduplicated_rows = [
        (doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()
    ]
    canonical_ids = {
        component_id
        for *_, component_id in brute_force.simhash_groups(deduplicated_rows)
    }
    contamination_rows = brute_force.benchmark_contamination(
        deduplicated_rows, benchmark
    )
    clean_ids = {
        doc_id for doc_id, *_, contaminated in contamination_rows if not contaminated
    }
    return [row for row in deduplicated_rows if row[0] in canonical_ids & clean_ids]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_pipeline_output_matches_reference(spark, data_root, tmp_path, data):
    synthetic_corpora = {"awkward": build_edge_case_corpus(), "empty": {}}
    data_dir = (
        write_corpus(tmp_path, synthetic_corpora[data])
        if data in synthetic_corpora
        else data_root / "sf0.001"
    )
    expected = expected_pipeline_output(
        *(brute_force.read_rows(data_dir, t) for t in ("documents", "benchmark"))
    )
    result_df = corpus_pipeline.run(spark, str(data_dir)).drop("token_ids")
    assert collect_sorted(result_df) == sorted(
        brute_force.byte_bpe_round_trip(expected)
    )


def test_stages_preserve_all_columns_of_edge_case_rows(spark, tmp_path):
    footer = random_text(0, 12)
    benchmark_text = random_text(1, 12)
    bodies = [random_text(10 + n, 60) for n in range(5)]
    rows = [
        (n or None, f"{body}\n{footer}", None, None, 1) for n, body in enumerate(bodies)
    ]
    rows += [
        rows[1],
        (5, f"{random_text(2, 60)} {benchmark_text}"),
        (6, None),
        (None, None),
    ]
    data_dir = str(write_corpus(tmp_path, {"benchmark": [(1, benchmark_text)]}))

    colliding_columns = "row key kept kept_text n_dropped fingerprint contaminated token_ids a.b".split()
    docs = create_corpus_df(spark, "documents", rows).withColumns(
        dict.fromkeys(colliding_columns, F.lit("x"))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes

    rows_without_footer = [
        (n or None, body, None, None, len(body)) for n, body in enumerate(bodies[:4])
    ]
    assert collect_sorted(docs) == [
        (*row, *"x" * len(colliding_columns)) for row in [*rows_without_footer, rows[4]]
    ]
    assert corpus_pipeline.encode(spark, docs, data_dir).count() == 5


def test_cli_writes_checkpoints_and_rerun_reuses_them(spark, tmp_path):
    rows = [
        (1, random_text(1, 60)),
        (2, random_text(1, 60)),
        (3, "too short"),
        (4, random_text(4, 60)),
    ]
    data_dir = write_corpus(
        tmp_path / "data", {"documents": rows, "benchmark": [(1, random_text(4, 12))]}
    )
    checkpoint_dir = tmp_path / "stages"
    output_dir = str(tmp_path / "encoded")
    corpus_pipeline.main([str(data_dir), output_dir, "--stages", str(checkpoint_dir)])
    assert collect_sorted(spark.read.parquet(output_dir), "doc_id") == [(1,)]

    checkpoint_paths = set(checkpoint_dir.rglob("*"))
    counts = [
        docs.count()
        for _, docs in corpus_pipeline.run_pipeline(
            spark, str(data_dir), str(checkpoint_dir)
        )
    ]
    assert counts == [3, 3, 2, 1, 1]
    assert set(checkpoint_dir.rglob("*")) == checkpoint_paths
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(data_dir), output_dir])


def test_stage_reruns_after_failed_write(spark, tmp_path):
    def run_stage(expr: str, source: str = "crawl"):
        checkpoints = StageCheckpoints(spark, str(tmp_path), source)
        return collect_sorted(
            checkpoints.result(
                "only", lambda: spark.range(2).selectExpr(f"{expr} AS n")
            )
        )

    with pytest.raises(Exception, match="made-up failure"):
        run_stage("if(id = 0, id, raise_error('made-up failure'))")
    assert run_stage("id + 1") == run_stage("id + 100") == [(1,), (2,)]
    with pytest.raises(ValueError, match="holds the stages of"):
        run_stage("id", source="another crawl")
