"""Test the command-line interface."""

import pytest

from loamline import cli
from loamline.jobs import JOBS

pytestmark = pytest.mark.usefixtures("running_session")


@pytest.fixture
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
