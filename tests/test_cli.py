"""The command line writes any analysis and refuses unknown names."""

from passbook.__main__ import main


def test_run_writes_an_analysis(spark, data_dir, tmp_path):
    out = str(tmp_path / "spend")
    assert main(["run", "monthly_spend", "--data", str(data_dir / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_analysis(spark, data_dir):
    assert main(["run", "no_such_analysis", "--data", str(data_dir / "sf0.001")]) == 2
