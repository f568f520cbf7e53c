"""The job catalog and the command line."""

from __future__ import annotations

import inspect

from tallybayes.__main__ import main
from tallybayes.plans.catalog import JOB_NAMES, job
from tallybayes.sources.tables import _glob_escape


def test_every_job_resolves_to_a_function_of_session_and_folder():
    assert len(JOB_NAMES) == len(set(JOB_NAMES))
    for name in JOB_NAMES:
        params = list(inspect.signature(job(name)).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == list(JOB_NAMES)


def test_glob_characters_in_paths_are_escaped():
    assert _glob_escape("/data/run[1]/x*.parquet") == "/data/run\\[1\\]/x\\*.parquet"
    assert _glob_escape("/data/sf0.01/news_files.parquet") == "/data/sf0.01/news_files.parquet"
