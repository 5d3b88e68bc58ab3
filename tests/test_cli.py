"""The command line lists every job with a description and runs one."""

from __future__ import annotations

import os

from tripwise.__main__ import available_jobs, main


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in lines}
    assert names == set(available_jobs())
    assert all(len(line.split()) > 1 for line in lines)


def test_run_writes_a_result(spark, sf0001, out_dir):
    main(["run", "segment_shares", sf0001, "--out", out_dir])
    back = spark.read.parquet(out_dir)
    assert back.columns == ["service", "segment", "trips", "percent"]
    assert back.count() == 6
    assert os.path.isdir(out_dir)
