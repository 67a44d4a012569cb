import numpy as np
import pytest

from riskloom.jobs.data_quality import run_inspection
from tests.support import make_df


def test_data_quality_report_lists_each_issue(spark, tmp_path):
    run_inspection({"people": make_df(spark, "id string", ["a", "b"])}, str(tmp_path))
    (report_path,) = (tmp_path / "reports" / "table_name=people").glob("*.txt")
    assert report_path.read_text().splitlines() == [
        "Table: people",
        "Shape: 2 rows, 1 columns",
        "Quality: 95 of 100",
        "Issue: nearly every id is different (5 points off)",
    ]
