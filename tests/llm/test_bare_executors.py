"""Test that the operators run on executors where the package is not installed."""

import os
import subprocess
import sys
from pathlib import Path

DRIVER_SCRIPT = """
import importlib.util, sys
from concurrent.futures import ThreadPoolExecutor

repository, data_dir, shared_dir = sys.argv[1:]
sys.path.append(repository)
import corpus_pipeline
from matchlake.llm import queries
from matchlake.session import build_session

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": shared_dir})
assert spark.sparkContext.range(1).map(lambda _: importlib.util.find_spec("matchlake")).collect() == [None]
names = "near_duplicates contamination language_identification main_texts personal_data source_divergence".split()
jobs = [corpus_pipeline.run, *(getattr(queries, f"run_{name}") for name in names)]
assert all(ThreadPoolExecutor(3).map(lambda job: job(spark, data_dir).collect(), jobs))
"""


def test_jobs_run_without_package_on_executors(small_dir, tmp_path):
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        Path(__file__).parents[2],
        os.path.abspath(small_dir),
        tmp_path,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=500
    )
    assert result.returncode == 0, result.stderr[-3000:]
