"""Check the physical plan properties that determine whether the operators scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import settings
from touchline.llm import queries
from touchline.llm.simhash import drop_near_duplicates


@pytest.fixture
def plans_of(spark, data_root, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's writes, then its result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def capture_plans(query):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


@pytest.mark.parametrize("name", ["url_verdicts", "quality_verdicts", "line_dedup"])
def test_plans_have_no_python_udfs_or_cartesian_products(plans_of, name):
    plans = "".join(plans_of(getattr(queries, name)))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    ("name", "call"),
    [("byte_bpe_round_trip", "encode("), ("benchmark_contamination", "scan(")],
)
def test_text_udf_runs_once_without_shuffle(plans_of, name, call):
    plan = plans_of(getattr(queries, name))[-1]
    assert plan.count(call) == plan.count("EvalPython") == 1
    assert "Exchange" not in plan


def test_drop_near_duplicates_shuffles_documents_once(plans_of):
    def query(spark, data_dir):
        return drop_near_duplicates(queries.read_table(spark, data_dir, "documents"))

    plan_above_scan = plans_of(query)[-1].split("FileScan parquet [doc_id")[0]
    assert plan_above_scan.count("Exchange") == 1
