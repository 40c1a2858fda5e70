"""Tests for the command-line interface."""

import inspect
from datetime import date
from unittest import mock

import pytest

from pulseward import cli
from pulseward.streaming.runner import TriggerPolicy
from tests.support import read_table_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_required_options_satisfy_job_signature(command):
    signature = inspect.signature(cli.COMMANDS[command])
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ][1:]
    _, options = cli.parse(
        [command, *[f"--{name.replace('_', '-')}=dataset_preview" for name in required]]
    )
    signature.bind(None, **options)


def test_options_are_parsed_to_expected_types():
    command_line = "backfill --source s --output o --model-store m --first-date 2025-03-04 --threshold .8"
    _, options = cli.parse(command_line.split())
    assert (options["first_date"], options["last_date"], options["threshold"]) == (
        date(2025, 3, 4),
        None,
        0.8,
    )
    _, options = cli.parse(
        "batch-readings --source s --output o --checkpoint c --batch-limit 5 --finish".split()
    )
    assert options["pace"] == TriggerPolicy(batch_limit=5, finish=True)


def test_report_output_directory_matches_report_name(spark, data_dir, tmp_path):
    with mock.patch("pulseward.cli.build_session", return_value=spark):
        cli.main(
            [
                "report",
                "--name",
                "dataset_preview",
                "--data-dir",
                data_dir,
                "--output",
                str(tmp_path),
            ]
        )
    assert len(read_table_rows(tmp_path / "dataset_preview")) == 10
