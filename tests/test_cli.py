"""The command-line entry point runs a job in its own process and saves the result."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq
from riverbed.session import work_dir


def _run(data_root, job, *options):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    command = [sys.executable, "-m", "riverbed", job, os.path.join(data_root, "sf0.001"), "--master", "local[2]", *options]
    return subprocess.run(command, cwd=repo, env=env, capture_output=True, text=True, timeout=600)


def test_cli_runs_a_job(spark, data_root):
    out = work_dir(spark, "test-cli").removeprefix("file:")
    done = _run(data_root, "top_words", "--out", out, "--show", "3")
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["rank", "word", "count"]
    assert table.num_rows == 100


def test_cli_continues_a_stream_job(data_root, tmp_path):
    results = []
    for run in ("first", "second"):
        done = _run(data_root, "word_count_job", "--work", str(tmp_path / "work"), "--out", str(tmp_path / run))
        assert done.returncode == 0, done.stderr[-2000:]
        results.append(sorted(pq.read_table(tmp_path / run, columns=["word", "count"]).to_pylist(), key=str))
        batches = len(list((tmp_path / "work" / "wordcount-output").iterdir()))
    assert results[0] == results[1] and len(results[0]) > 100
    assert batches == 1


def test_cli_rejects_options_a_job_lacks(data_root):
    assert "takes no --kafka" in _run(data_root, "top_words", "--kafka", "a=b").stderr
