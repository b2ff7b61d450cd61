"""Tests that the CLI publishes query results and reports missing inputs."""

import os
import subprocess
import sys
from pathlib import Path

import bidyard
from bidyard.llm.__main__ import main
from bidyard.sources.tables import read_input, read_table
from tests.llm.corpora import collect_sorted_rows


def test_publishes_result_under_query_name(spark, sample_dir, tmp_path):
    assert (
        main(["url_verdicts", "--data", sample_dir, "--out", str(tmp_path)], spark) == 0
    )
    published = read_table(spark, f"{tmp_path}/url_verdicts")
    assert collect_sorted_rows(published, "page_id") == collect_sorted_rows(
        read_input(spark, sample_dir, "pages"), "page_id"
    )


def test_reports_missing_table(spark, tmp_path, capsys):
    assert (
        main(["token_counts", "--data", str(tmp_path), "--out", str(tmp_path)], spark)
        == 1
    )
    assert "Cannot find the documents table" in capsys.readouterr().err


def test_workers_do_not_need_the_library_installed(sample_dir, tmp_path):
    python_worker_queries = [
        "token_counts",
        "packed_pieces",
        "repeated_passages",
        "near_duplicate_groups",
        "url_verdicts",
    ]
    script = (
        f"import sys; sys.path.insert(0, {str(Path(bidyard.__file__).parents[1])!r})\n"
        "from bidyard.llm.__main__ import build_session, main\n"
        "spark = build_session(master='local[2]', settings={'spark.sql.shuffle.partitions': '2'})\n"
        f"sys.exit(any(main([name, '--data', {sample_dir!r}, '--out', 'out'], spark) for name in {python_worker_queries}))"
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)
