"""The command-line entry finds every report and runs one into a folder."""

from __future__ import annotations

import tempfile

from clicklens.__main__ import main, report_jobs


def test_lists_reports():
    jobs = report_jobs()
    assert {"top_categories", "word_count", "hits_by_hour", "ingest_user_actions"} <= set(jobs)


def test_runs_a_report_into_a_folder(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    main(["top_categories", f"{data_root}/sf0.001", "--out", out])
    assert 0 < spark.read.parquet(out).count() <= 10
