"""Test the CLI end to end, from input files to exit codes."""

import json

import pyarrow.parquet as pq
import pytest

from gablemark import cli
from gablemark.commands import COMMANDS


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a command, asserts success and returns its output rows."""

    def run_command(*args) -> list[dict]:
        output_path = tmp_path_factory.mktemp("command") / "result"
        assert cli.main([*map(str, args), "--out", str(output_path)]) == 0
        return pq.read_table(output_path).to_pylist() if output_path.exists() else []

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_gate_command_exit_codes(spark, tmp_path):
    for name, mae in {"old": 100, "new": 110}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "metadata.json").write_text(
            json.dumps({"holdout": {"mae": mae}})
        )
    args = ["gate", str(tmp_path / "old"), str(tmp_path / "new")]
    assert cli.main(args) == cli.EXIT_BLOCKED
    assert cli.main([*args, "--tolerance", "0.2"]) == 0
    assert cli.main([*args[:2], str(tmp_path / "none")]) == cli.EXIT_BAD_INPUT
