"""Writer jobs: what lands on disk, and queries without reference SQL on the real tables."""

from __future__ import annotations

import glob
import os
import re
import tempfile
from collections import Counter

import pytest

from kestrel.plans import files, links, records, text
from kestrel.plans.common import decoded
from kestrel.sources import quarantine
from kestrel.sources.lines import read_line_table
from tests.test_edges import union_find


def written_lines(spark, folder):
    return Counter(r.value for r in spark.read.option("lineSep", "\n").text(folder).collect())


def test_run_stamped_job_writes_lines_and_rejects(spark, sf001, scratch):
    out = tempfile.mkdtemp(prefix="job-", dir=scratch)
    lines = Counter(r.line for r in links.lone_link_pairs_job(spark, sf001, out=out).collect())
    folders = [f for f in glob.glob(os.path.join(out, "OUT_*")) if not f.endswith("_rejected")]
    assert len(folders) == 1 and re.fullmatch(r"OUT_\d{4}-\d{2}-\d{2}\.\d{2}-\d{2}-\d{2}", os.path.basename(folders[0]))
    assert written_lines(spark, folders[0]) == lines
    rejected = spark.read.parquet(folders[0] + "_rejected")
    assert rejected.columns == ["line_id", "source_file", "line"]
    assert rejected.count() == links.decode_link_lines(spark, sf001).where("NOT valid").count()


def test_sorted_job_writes_in_position_order(spark, sf001, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="job-", dir=scratch), "sorted")
    rows = links.one_way_links_sorted_job(spark, sf001, out=out).collect()
    by_pos = [r.line for r in sorted(rows, key=lambda r: r.pos)]
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    on_disk = [line.rstrip("\n") for p in parts for line in open(p, encoding="utf-8")]
    assert on_disk == by_pos
    assert [r.pos for r in sorted(rows, key=lambda r: r.pos)] == list(range(1, len(rows) + 1))


def test_tuple_job_writes_second_listing(spark, sf001, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="job-", dir=scratch), "counts")
    lines = text.word_count_space_tuple_job(spark, sf001, out=out).collect()
    listing = written_lines(spark, out + "_listing")
    assert sum(listing.values()) == len(lines)
    assert all(": " in line for line in listing)


def test_flat_join_job_lines_are_json_arrays(spark, sf001, scratch):
    import json

    out = os.path.join(tempfile.mkdtemp(prefix="job-", dir=scratch), "flat")
    records.order_lines_flat_join_job(spark, sf001, out=out)
    for line in written_lines(spark, out):
        fields = json.loads(line)
        assert fields[0] == "order" and all(isinstance(f, str) for f in fields)


@pytest.mark.parametrize(
    "job,table",
    [
        (links.lone_link_pairs_tuple_job, "link_lines"),
        (links.surplus_links_job, "link_lines"),
        (links.one_way_links_sorted_job, "link_lines"),
        (records.order_lines_join_job, "record_lines"),
        (records.order_lines_join_tuple_job, "record_lines"),
        (records.order_lines_flat_join_job, "record_lines"),
        (text.word_index_job, "doc_lines"),
        (text.word_index_tuple_job, "doc_lines"),
        (text.token_document_index_job, "doc_lines"),
    ],
)
def test_jobs_write_their_lines_and_set_invalid_ones_aside(spark, sf001, scratch, job, table):
    base = tempfile.mkdtemp(prefix="job-", dir=scratch)
    # a line made up for the test, cut off on purpose
    cut_off = spark.createDataFrame([(-1, "made/up.json", '["cut", "o')], "line_id bigint, source_file string, line string")
    read_line_table(spark, sf001, table).union(cut_off).write.parquet(f"{base}/{table}.parquet")
    out = os.path.join(base, "out")
    lines = job(spark, base, out=out).collect()
    [rejected] = glob.glob(out + "_rejected") + glob.glob(os.path.join(out, "OUT_*_rejected"))
    want = quarantine(decoded(spark, base, table)).collect()
    assert want and Counter(spark.read.parquet(rejected).collect()) == Counter(want)
    # a token may hold a newline, which ends a line of the text file
    pieces = Counter(piece for r in lines for piece in r.line.split("\n"))
    assert written_lines(spark, rejected.removesuffix("_rejected")) == pieces


def test_an_existing_folder_stops_a_job_before_it_writes(spark, sf001, scratch):
    base = tempfile.mkdtemp(prefix="job-", dir=scratch)
    out = os.path.join(base, "taken")
    os.mkdir(out)
    for job in (
        links.surplus_links_job, links.one_way_links_sorted_job, records.order_lines_flat_join_job,
        text.token_document_index_job, text.word_count_space_job, text.word_count_space_tuple_job,
    ):
        with pytest.raises(FileExistsError):
            job(spark, sf001, out=out)
    assert os.listdir(base) == ["taken"] and not os.listdir(out)


@pytest.mark.parametrize(
    "table,from_files,from_table",
    [
        ("doc_lines", files.word_index_from_files, text.word_index_job),
        ("record_lines", files.order_lines_join_from_files, records.order_lines_join_job),
    ],
)
def test_file_jobs_equal_table_jobs(spark, sf001, scratch, table, from_files, from_table):
    base = tempfile.mkdtemp(prefix="files-", dir=scratch)
    folder = os.path.join(base, "in")
    os.mkdir(folder)
    rows = [r.line for r in spark.read.parquet(f"{sf001}/{table}.parquet").orderBy("line_id").collect()]
    third = len(rows) // 3  # the second file is the larger one, which Spark reads first
    for name, part in (("a.txt", rows[:third]), ("b.txt", rows[third:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(["not JSON", *part]))  # without a final newline
    got = Counter(r.line for r in from_files(spark, folder, out=os.path.join(base, "out")).collect())
    assert got == Counter(r.line for r in from_table(spark, sf001, out=os.path.join(base, "table")).collect())
    [rejected] = glob.glob(os.path.join(base, "out", "OUT_*_rejected"))
    sources = {os.path.basename(r.source_file) for r in spark.read.parquet(rejected).collect()}
    assert sources == {"a.txt", "b.txt"}


def test_mutual_link_groups_equal_union_find_on_the_table(spark, sf01):
    links_df = links.decode_link_lines(spark, sf01).where("valid").select("src", "dst")
    pairs = {(r.src, r.dst) for r in links_df.collect()}
    mutual = sorted({(min(s, d), max(s, d)) for s, d in pairs if s != d and (d, s) in pairs})
    got = {r.vertex: r.component for r in links.mutual_link_groups(spark, sf01).collect()}
    assert got == union_find(mutual)


def test_table_jobs_do_not_disturb_each_others_results(spark, sf001):
    from kestrel.plans import hotels, library

    jobs = [
        links.load_link_lines_table, links.one_way_links_table_job, links.links_minus_mutual_table_job,
        library.authors_patched, library.books_by_years, library.library_catalog_job,
        hotels.hotel_catalog_job, text.word_count_table_job,
    ]
    results = [job(spark, sf001) for job in jobs]
    counts_late = [df.count() for df in results]
    counts_again = [job(spark, sf001).count() for job in jobs]
    assert counts_late == counts_again
