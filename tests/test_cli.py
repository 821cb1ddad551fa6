"""Tests for the command-line interface."""

from datetime import date

import pytest

from paperpulse.cli import build_parser, main
from paperpulse.jobs import all_jobs
from tests.comparing import to_tuples
from tests.tables import paper


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_parses_options_using_job_parameter_types():
    parser = build_parser()
    load_args = parser.parse_args(
        "load_domain_table data --start-year 2010 --no-land".split()
    )
    assert (
        load_args.domain,
        load_args.start_year,
        load_args.land,
        load_args.process,
    ) == ("hep-ex", 2010, False, True)
    emerging_args = parser.parse_args("emerging_terms data --since 2020-02-01".split())
    assert emerging_args.since == date(2020, 2, 1)
    with pytest.raises(SystemExit):
        parser.parse_args("top_authors data --top-n many".split())


def test_runs_and_saves_report(spark, tables, output_dir):
    data_dir = tables(
        papers=[paper("a", title="Jet decay"), paper("b", domain="cs.AI", title="Jet")]
    )
    options = "--name word_trends --family hep --terms jet flow".split()
    main(["family_report", data_dir, "--save", output_dir, *options])
    assert to_tuples(spark.read.parquet(output_dir)) == [("hep", "2012", "jet", 1)]
