import pytest

from riskloom.catalog import discover_queries
from riskloom.cli import main
from riskloom.schemas import PROFILES
from riskloom.sources.warehouse import Warehouse
from tests.support import write_files


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_run_writes_result_to_output_dir(spark, odd_dir, tmp_path, capsys):
    main(["run", "segment_amount_thresholds", odd_dir, "--output", str(tmp_path)])
    assert "risk_segment" in capsys.readouterr().out
    assert {path.name for path in tmp_path.iterdir()} == {"result", "thresholds"}


def test_load_appends_to_warehouse(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"customer_profiles.csv": "customer_id\nC1\n"}
    )
    output_args = [
        "--warehouse",
        f"{tmp_path}/out",
        "--report-dir",
        f"{tmp_path}/report",
    ]
    main(["load", input_dir, "--mode", "append", *output_args])
    assert Warehouse(spark, f"{tmp_path}/out").count_rows(PROFILES) == 1


def test_database_load_requires_db_url(spark, tmp_path):
    with pytest.raises(SystemExit, match="RISKLOOM_DB_URL"):
        main(["load", str(tmp_path), "--database"])
