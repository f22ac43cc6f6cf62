from datetime import date
from pathlib import Path

import pytest

from ritornello import RiskRules, Segment, cli
from ritornello.queries.risk import EARLY_WARNING


def parse_command_kwargs(*argv: str) -> dict:
    options = cli.build_parser().parse_args(argv)
    return cli.build_query_kwargs(cli.COMMANDS[options.command], options)


def test_cli_options_map_to_query_kwargs():
    options = ["--as-of=2026-01-31", "--plan-id=2", "--low-minutes=45", "--no-save"]
    assert parse_command_kwargs("risk_report_saved", "in", *options) == {
        "out_dir": None,
        "as_of": date(2026, 1, 31),
        "rules": RiskRules(low_minutes=45),
        "segment": Segment(plan_id=2),
        "only_at_risk": True,
        "save": False,
    }
    assert parse_command_kwargs("risk_history_runs", "in", "--cutoffs", "2026-01-01")[
        "cutoffs"
    ] == [date(2026, 1, 1)]
    assert parse_command_kwargs("risk_report_tuned", "in")["rules"] == EARLY_WARNING


def test_rejects_option_not_supported_by_query():
    with pytest.raises(SystemExit):
        parse_command_kwargs("device_share", "in", "--market-id=4")


def test_missing_input_and_invalid_values_exit_with_error_message(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="error: there is no export .*payments.parquet"
    ):
        cli.main(["stream_daily_revenue", str(tmp_path)])
    with pytest.raises(SystemExit, match="error: low_minutes can't be negative"):
        cli.main(["risk_flags", str(tmp_path), "--low-minutes=-5"])


def test_prints_or_exports_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(["retention_matrix", awkward_dir, "--market-id=4", "--horizon=2"])
    stdout = capsys.readouterr().out
    assert "Borduña" in stdout and "month_2" in stdout and "month_3" not in stdout
    cli.main(
        ["table_counts", awkward_dir, f"--export={tmp_path}/counts", "--format=csv"]
    )
    assert (
        spark.read.csv(f"{tmp_path}/counts", header=True).select("table_name").count()
        == 9
    )


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.COMMANDS if f"`{name}`" not in readme] == []
