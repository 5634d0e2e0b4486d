"""Folders of plain text files as input, with files made up for the tests."""

import os

import pytest

from kestrel.plans import classify, clickstream, flights, lexicon, session_docs
from kestrel.session import TEXT_TABLES, text_lines
from kestrel.streaming import clicks

from conftest import sf_dir


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 4 KB."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_files_of_one_name_stay_apart_in_any_blocks(spark, tmp_out, small_blocks):
    texts = {f"dt=2013-05-0{day}/hour=0{hour}/events-000.json": [f"{day} {hour} {i}" for i in range(1500)]
             for day in (1, 2) for hour in (3, 4)}
    texts |= {"top +%20 é.log": ["", " only ", ""], "empty.log": []}
    for name, lines in texts.items():
        _write(tmp_out, name, "".join(f"{line}\n" for line in lines))
    rows = text_lines(spark, tmp_out).collect()
    assert sorted(map(tuple, rows)) == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_every_line_ending(spark, tmp_out):
    _write(tmp_out, "a.txt", "one\r\ntwo\rthree\n\n\tfour ")
    rows = text_lines(spark, os.path.join(tmp_out, "a.txt")).collect()
    assert sorted(map(tuple, rows)) == [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, "three"), ("a.txt", 4, ""),
                                        ("a.txt", 5, "\tfour ")]


JOBS = {
    "click_log": clickstream.clickstream_summary, "session_docs": session_docs.summarize_session_docs,
    "flight_lines": flights.flight_reject_report, "passenger_lines": classify.survival_rate_by_class,
    "flower_lines": classify.species_feature_stats, "lexicon_lines": lexicon.lexicon_bucket_sizes,
}


@pytest.mark.parametrize("name", TEXT_TABLES)
def test_jobs_read_text_folders_like_tables(spark, tmp_out, name):
    files = {}
    for row in spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{name}.parquet")).distinct().orderBy("line_no").collect():
        files.setdefault(row[TEXT_TABLES[name]], []).append(row["line"])
    for file, lines in files.items():
        _write(os.path.join(tmp_out, name), file, "".join(f"{line}\n" for line in lines))
    # Floating-point sums may differ in their last digits.
    rounded = lambda df: sorted(str([round(x, 6) if isinstance(x, float) else x for x in row]) for row in df.collect())
    assert rounded(JOBS[name](spark, tmp_out)) == rounded(JOBS[name](spark, sf_dir("sf0.001")))


def test_streams_read_text_folders(spark, tmp_out):
    line = '{"user": %d, "session_id": "s", "createdAt": "2013-05-08T08:00:00Z", "type": "Login"}\n'
    source, state = os.path.join(tmp_out, "click_log"), os.path.join(tmp_out, "state")
    for hour in (3, 4):
        _write(source, f"dt=2013-05-08/hour=0{hour}/events-000.json", line % 1 + "junk\n" + line % hour)
        events = clicks.stream_click_ingest(spark, tmp_out, state)
    assert sorted((r.log_file[19:21], r.line_no, r.user, r.received_at.hour) for r in events.collect()) == [
        ("03", 1, "1", 3), ("03", 3, "3", 3), ("04", 1, "1", 4), ("04", 3, "4", 4)]
