from pathlib import Path

import pytest

from lotwise import cli
from lotwise.jobs import JOBS


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_lists_all_jobs_with_descriptions_when_no_job_is_given(capsys):
    cli.main([])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(JOBS)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []
