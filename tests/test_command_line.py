"""Tests for command-line argument parsing."""

import pytest

from lapsewatch.cli import COMMANDS, build_parser


def test_options_can_be_loaded_from_file_and_overridden(tmp_path):
    options_file = tmp_path / "training.options"
    options_file.write_text("--events=logs\n--view=forecast\n--trials=20\n")
    options = build_parser().parse_args(
        ["train", f"@{options_file}", "--trials=3", "--output=out"]
    )
    assert (options.events, options.view, options.trials) == ("logs", "forecast", 3)


def test_help_lists_all_options_for_every_command(capsys):
    for name, command in COMMANDS.items():
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([name, "--help"])
        help_text = capsys.readouterr().out
        assert all(f"--{option}" in help_text for option in command.options)
