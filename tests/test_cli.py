import pytest

from caseloom import cli


def test_passes_options_to_job(spark, awkward_dir, output_dir):
    options = "--table contacts --fields phone gender --months 2021-09 --modified-start 2030-01-01 --no-check-extracts"
    cli.main(["field_qc_report", awkward_dir, *options.split(), "--result", output_dir])
    result = spark.read.parquet(output_dir)
    assert result.columns == ["table_name", "field", "overall_sql", "sep_sql"]
    assert [row.overall_sql for row in result.collect()] == [0] * 4


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_all_jobs())
    assert "open_extracts" not in help_text
