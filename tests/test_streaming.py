"""Test that streaming results match batch regardless of entry order, batching or interruptions."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from paperpulse.jobs import all_jobs
from paperpulse.sources.versioned import VersionedTable
from paperpulse.streaming.entries import stream_land_entries
from paperpulse.streaming.trends import stream_papers_per_month, stream_surge_alerts
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.failures import fail_once
from tests.tables import entry, paper, read_table, write_file

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


class StreamingSource:
    """A copy of the edge-case tables with an empty feed directory that tests fill file by file."""

    def __init__(self, source: str, folder: Path):
        self.data_dir = str(
            shutil.copytree(source, folder, ignore=lambda *_: ["feed_entries.parquet"])
        )
        self._arrivals = folder / "feed_entries.parquet"
        self._arrivals.mkdir()
        entries = read_table(source, "feed_entries")
        random.Random(3).shuffle(entries)
        self.halves = [entries[:120], entries[80:]]

    def deliver(self, entries: list[dict]) -> None:
        file_index = len(list(self._arrivals.iterdir()))
        write_file(self._arrivals / f"{file_index}.parquet", "feed_entries", entries)


@pytest.fixture
def feed(awkward_dir, tmp_path):
    return StreamingSource(awkward_dir, tmp_path / "tables")


def test_new_words_reflect_papers_table_changes_between_runs(spark, feed, output_dir):
    def run_new_words(*existing_titles):
        papers = [paper("p", title=title) for title in existing_titles]
        write_file(Path(feed.data_dir, "papers.parquet"), "papers", papers)
        result = STREAMING_JOBS["stream_new_words"](
            spark, feed.data_dir, output_dir=output_dir
        )
        return dict(to_tuples(result.select("word", "papers")))

    feed.deliver([entry(1, "a", title="quux zork")])
    assert run_new_words() == {"quux": 1, "zork": 1}
    assert run_new_words("zork") == {"quux": 1}
    feed.deliver([entry(2, "b", title="quux zork")])
    assert run_new_words("zork") == {"quux": 2}
    assert run_new_words() == {"quux": 2, "zork": 2}


@pytest.mark.parametrize("after_publishing", [False, True])
def test_batch_retry_is_idempotent(
    spark, feed, output_dir, monkeypatch, after_publishing
):
    feed.deliver(feed.halves[0])
    fail_once(monkeypatch, VersionedTable, "upsert", after=after_publishing)
    with pytest.raises(StreamingQueryException):
        stream_papers_per_month(spark, feed.data_dir, output_dir=output_dir)
    feed.deliver(feed.halves[1])
    result = stream_papers_per_month(spark, feed.data_dir, output_dir=output_dir)
    assert_matches_sql(result, "stream_papers_per_month", feed.data_dir)


def test_late_entries_retract_alert(spark, feed, output_dir):
    def run_surge_alerts():
        result = stream_surge_alerts(spark, feed.data_dir, output_dir=output_dir)
        return [str(week) for (week,) in to_tuples(result.select("week_start"))]

    feed.deliver([entry(n, f"p{n}", "2025-03-12", summary="decay") for n in range(2)])
    assert run_surge_alerts() == ["2025-03-10"]
    feed.deliver(
        [entry(n, f"p{n}", "2025-03-09T23:59", summary="decay") for n in range(2, 7)]
    )
    assert run_surge_alerts() == ["2025-03-03"]


def test_quarantines_invalid_entries_and_restores_spark_conf(spark, tables, output_dir):
    entries = [
        entry(1, "a"),
        entry(2, "b", None),
        entry(3, "c", categories=[None, "nlin"]),
    ]
    original_conf = spark.conf.getAll
    landed = stream_land_entries(
        spark, tables(feed_entries=entries), output_dir=output_dir
    )
    assert to_tuples(landed.select("id")) == [("a",)]
    quarantined = spark.read.parquet(f"{output_dir}/set_aside").select(
        "entry_id", "reason"
    )
    assert_same_rows(quarantined, [("b", "no_published"), ("c", "no_planned_domain")])
    assert spark.conf.getAll == original_conf
