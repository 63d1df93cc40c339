import pytest

from tests.support import assert_same_rows, run_reference_query
from touchline.cli import main


def test_query_writes_parquet_output(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_dir = str(tmp_path / "result")
    main(["query", "squad_totals", "--data", str(data_dir), "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), run_reference_query(data_dir, "squad_totals")
    )


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonesuch", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_missing_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["standings", "--warehouse", str(tmp_path / "mistyped")])
