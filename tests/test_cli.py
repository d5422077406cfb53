"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from coachyard import Station
from coachyard.catalog import jobs
from coachyard.cli import main
from tests.support import sample_folder, collect_sorted


def test_help_describes_every_job(capsys):
    for args in ([], *([name] for name in jobs())):
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "ran under 40% full" in " ".join(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, output):
    source = sample_folder("sf0.001")
    options = [
        "--start",
        "01/06/2025",
        "--all-lines",
        "--save",
        output,
        "--format",
        "csv",
    ]
    main(["revenue_summary", source, *options])
    expected_df = jobs()["revenue_summary"](
        spark, source, start="01/06/2025", all_lines=True
    )
    [part_file] = Path(output).glob("part-*")
    assert part_file.read_text().split() == [
        "total_revenue,company_count",
        ",".join(map(str, collect_sorted(expected_df)[0])),
    ]


def test_streaming_job_processes_available_data_and_stops(spark, output, capsys):
    main(
        [
            "stream_daily_takings",
            sample_folder("sf0.001"),
            "--output",
            output,
            "--show",
            "1",
        ]
    )
    assert "net_takings" in capsys.readouterr().out
    assert "daily_takings" in Station.open(spark, output)
