"""The command line runs the builds and reports written row counts."""

from __future__ import annotations

import os

from procura.__main__ import main
from procura.schemas import ORDER_COLUMNS, UPLOAD_SCHEMA
from procura.sources.layers import layer_path, read_layer
from tests.test_workbooks import _workbook


def test_silver_then_gold(spark, small_dir, workdir, capsys):
    assert main(["silver", "--input", small_dir, "--output", workdir]) == 0
    assert main(["gold", "--output", workdir]) == 0
    lines = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert int(lines["fact_procurement"]) == int(lines["silver"]) == read_layer(spark, workdir, "silver").count()
    assert "agg_transport_performance" in lines


def test_missing_input_is_an_error(workdir):
    assert main(["full-refresh", "--output", workdir]) == 1


def test_required_columns_stop_the_load(spark, workdir, tmp_path, capsys):
    header = [c for c in ORDER_COLUMNS if c != "priority"]
    upload = {"file_id": 7, "file_name": "landing/orders.xlsx", "header_row": header}
    spark.createDataFrame([[upload.get(f.name) for f in UPLOAD_SCHEMA]], UPLOAD_SCHEMA).write.parquet(str(tmp_path / "in/upload_files.parquet"))
    assert main(["silver", "--input", str(tmp_path / "in"), "--output", workdir, "--require-columns"]) == 2
    assert "landing/orders.xlsx (file 7): priority" in capsys.readouterr().err
    assert not os.path.exists(layer_path(workdir, "silver"))


def test_silver_from_a_folder_of_workbooks(spark, small_dir, workdir, tmp_path):
    landed = tmp_path / "landed"
    landed.mkdir()
    (landed / "orders.xlsx").write_bytes(_workbook())
    (landed / "broken.xlsx").write_bytes(b"not a workbook")
    assert main(["silver", "--input", small_dir, "--workbooks", str(landed), "--output", workdir]) == 0
    assert read_layer(spark, workdir, "silver").count() == 2
    unreadable = spark.read.parquet(f"{workdir}/unreadable_workbooks").collect()
    assert [r.path.endswith("broken.xlsx") for r in unreadable] == [True]
