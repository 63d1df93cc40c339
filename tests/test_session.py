from types import SimpleNamespace

import pytest

from tests.support import collect_sorted
from touchline import session
from touchline.sources.database import URL_SETTING, Database
from touchline.sources.files import HadoopFileSystem


def mock_cluster_session(**settings):
    """Return a minimal stub of a cluster SparkSession that supports config lookups."""
    spark_context = SimpleNamespace(
        applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf={"spark.master": "yarn", **settings}, sparkContext=spark_context
    )


def test_scratch_paths_are_unique_and_under_configured_shared_folder():
    spark = mock_cluster_session(**{session.SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first_path, second_path = (
        session.new_scratch_path(spark, "step") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/touchline-app-1/step-")
    assert first_path != second_path


def test_cluster_session_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.new_scratch_path(mock_cluster_session(), "step")
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.configured(mock_cluster_session())


def test_temporary_steps_deletes_only_data_materialized_in_scope(spark):
    def materialize_range():
        return session.materialize(spark.range(2))

    before_df = materialize_range()
    with session.temporary_steps(spark):
        scoped_dfs = [
            materialize_range(),
            *session.run_concurrently(spark, materialize_range),
        ]
    after_df = materialize_range()
    assert not any(
        HadoopFileSystem(spark).exists(df.inputFiles()[0]) for df in scoped_dfs
    )
    assert collect_sorted(before_df) == collect_sorted(after_df) == [(0,), (1,)]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
