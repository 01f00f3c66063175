import pytest

from tilestats import cli
from tilestats.defaults import YEARS


def parse_args(*argv):
    return cli.build_parser().parse_args(argv)


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_args(name, "--help")
    assert "--output" in capsys.readouterr().out


def test_update_defaults_to_aggregate_only_and_accepts_overrides():
    default_args = parse_args("update-tile-years", "tables", "raw")
    assert (default_args.years, default_args.sync, default_args.aggregate) == (
        YEARS,
        False,
        True,
    )
    custom_args = parse_args(
        "update-tile-years",
        "tables",
        "raw",
        "--years",
        "2021, 2019",
        "--sync",
        "--no-aggregate",
    )
    assert (custom_args.years, custom_args.sync, custom_args.aggregate) == (
        (2019, 2021),
        True,
        False,
    )


def test_rebuild_defaults_to_fixed_2023_at_zoom_13():
    args = parse_args("rebuild-one-slice", "tables")
    assert (args.year, args.d_type, args.zoom) == (2023, "fixed", 13)


@pytest.mark.parametrize(
    "words",
    [
        ["--colour", "red"],
        ["--year", "2020"],
        ["--types", "radio"],
        ["--years", "soon"],
    ],
)
def test_unknown_options_and_values_are_rejected(words):
    with pytest.raises(SystemExit, match="2"):
        parse_args("build-tile-years", "tables", *words)


def test_builds_leaderboard_from_published_summary(
    spark, small_world, tmp_path, capsys
):
    summary_path = str(tmp_path / "summary.csv")
    output_path = str(tmp_path / "board")
    cli.main(["country-summary", small_world, "--target", summary_path])
    assert "avg_d_mbps_w" in capsys.readouterr().out

    filter_args = [
        "--year",
        "2023",
        "--d-type",
        "mobile",
        "--region",
        "World",
        "--top-n",
        "10",
    ]
    cli.main(
        [
            "leaderboard",
            small_world,
            "--published",
            summary_path,
            *filter_args,
            "--output",
            output_path,
        ]
    )
    assert [row.rank for row in spark.read.parquet(output_path).collect()] == list(
        range(1, 11)
    )
