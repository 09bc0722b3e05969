import pytest

from firmatlas import cli, jobs
from tests.support import read_csv_rows


def test_job_parameters_are_exposed_as_cli_arguments(spark, sample_tables, out):
    filter_args = ["--cities", "araraquara", "Nowhere", "--uf", "SP"]
    cli.main(["active_by_city", "--tables", sample_tables, "--out", out, *filter_args])
    assert {row["municipio"] for row in read_csv_rows(f"{out}/active_by_city")} == {
        "araraquara"
    }


def test_invalid_input_exits_with_error_message(spark, sample_tables):
    with pytest.raises(
        SystemExit,
        match="active_by_city: The city list has no city named Nowhere in SP",
    ):
        cli.main(["active_by_city", "--tables", sample_tables, "--cities", "Nowhere"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)
