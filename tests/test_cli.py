"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_runs_a_job(sf0001, workdir):
    out = os.path.join(workdir, "out")
    done = subprocess.run(
        [sys.executable, "-m", "tasador", "top_opportunities", sf0001, "--out", out, "--master", "local[2]"],
        cwd=workdir,
        env={**os.environ, "PYTHONPATH": REPO},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_cli_extracts_from_saved_pages(sf0001, workdir):
    os.makedirs(os.path.join(workdir, "saved", "nowhere"))
    found = {x: os.path.join(workdir, x) for x in ("table", "snapshots")}
    command = ["live_extraction", sf0001, "--master", "local[2]", "--set", f"endpoint={workdir}/saved", "--set", f"raw_table_path={found['table']}", "--set", f"snapshot_root={found['snapshots']}"]
    done = subprocess.run([sys.executable, "-m", "tasador", *command], cwd=workdir, env={**os.environ, "PYTHONPATH": REPO}, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "propertyCode" in done.stdout and not os.path.exists(found["table"])  # nothing found, nothing written
