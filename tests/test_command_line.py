import json

import pytest

from griya import __main__ as command_line
from griya.jobs import get_job_registry
from tests.tables import write_tables


def test_list_prints_every_job_with_description(capsys):
    command_line.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_job_registry().keys() and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_run_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        command_line.main(
            ["run", "dedupe_listings", "--data", "unused", "--out", "unused"]
        )
    assert "does not take out_dir" in capsys.readouterr().err
