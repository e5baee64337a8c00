"""The command line lists and runs the packaged jobs."""

import os

from brokerstat.__main__ import main
from brokerstat.jobs import JOBS


def test_list_and_run(spark, data_root, capsys, tmp_path):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "ingestion_report" in listed and "configured_job" in listed and len(listed) == len(JOBS)
    out = tmp_path / "report"
    assert main(["run", "ingestion_report", "--data", os.path.join(data_root, "sf0.01"),
                 "--show", "0", "--out", str(out)]) == 0
    expected = JOBS["ingestion_report"](spark, os.path.join(data_root, "sf0.01")).count()
    assert spark.read.parquet(str(out)).count() == expected > 1


def test_configured_console_job_prints_its_report(spark, data_root, capsys):
    from brokerstat.plans.settings import load_jobs, settings_table

    folder = os.path.join(data_root, "sf0.01")
    console = [j for j in load_jobs(settings_table(spark, folder), 1779062400) if j.console_writer]
    assert console
    job = console[0]
    assert main(["configured", "--data", folder, "--setting-id", str(job.setting_id),
                 "--now", "1779062400"]) == 0
    printed = capsys.readouterr().out
    assert "message_count" in printed and job.spec.label in printed
