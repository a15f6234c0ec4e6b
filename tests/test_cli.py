"""The command-line runner lists jobs and runs one."""

from tidewater.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "vaccination_coverage" in out and "stream_bars" in out


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    assert main(["peak_deaths_by_continent", sf001, "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
