"""The command-line runner writes a job's result as Parquet."""

import os
import subprocess
import sys

import duckdb
from tests.conftest import sf_folder

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_writes_the_job_result(scratch_dir):
    out = os.path.join(scratch_dir, "stats")
    env = dict(os.environ, PYTHONPATH=ROOT)
    command = [sys.executable, "-m", "ratingforge", "item_rating_stats", sf_folder("sf0.001"), out,
               "--master", "local[2]"]
    subprocess.run(command, env=env, cwd=scratch_dir, check=True, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    con = duckdb.connect()
    got = con.execute(f"select count(*), sum(ratings) from '{out}/*.parquet'").fetchone()
    want = con.execute(f"select count(distinct item_id), count(*) from "
                       f"'{sf_folder('sf0.001')}/item_ratings.parquet'").fetchone()
    assert got == want
