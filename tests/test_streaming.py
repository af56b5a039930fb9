"""Streaming jobs give the same final rows however their input is split over runs."""

import datetime

from kgcube.schema import LINE_SCHEMA, TRIG_SCHEMA
from kgcube.streaming import feeds

W = "http://onto.example.org/airfield#wingspan"
T0 = datetime.datetime(2026, 3, 14, 8, 0)


def delivery(spark, folder, name, file, lines, arrived):
    rows = [(file, i + 1, line, arrived) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


# Made-up deliveries; the last line of the first one is deliberately malformed.
FILE_A = [
    "# feed",
    f"<urn:k1> <{W}> \"10\"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:c1-mod> .",
    f"<urn:k1> <{W}> \"+5\"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:c1-mod> .",
    "<urn:k1> <urn:p> <urn:x>",
]
FILE_B = [
    f"<urn:k1> <{W}> \"007\"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:c1-mod> .",
    f"<urn:k2> <{W}> \"1\"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:c2-mod> .",
    "",
]


def run_lines(spark, src, out, start):
    lines = feeds.read_line_stream(spark, src, max_files_per_trigger=1)
    feeds.run_to_end(start(lines, out))


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    delivery(spark, src, "part-1", "incoming/2026/03/14/a.nq", FILE_A, T0)
    run_lines(spark, src, out, feeds.start_nquads_ingest)
    assert feeds.nquads_ingest_result(spark, out).count() == 2
    delivery(spark, src, "part-2", "incoming/2026/03/13/b.nq", FILE_B, T0 + datetime.timedelta(days=2))
    delivery(spark, src, "part-3", "incoming/2026/03/14/a.nq", FILE_A, T0 + datetime.timedelta(days=3))
    run_lines(spark, src, out, feeds.start_nquads_ingest)
    rows = feeds.nquads_ingest_result(spark, out).collect()
    assert len(rows) == 6
    assert len({(r.file, r.line_no, r.arrived) for r in rows}) == 6
    assert feeds.nquads_quarantine(spark, out).count() == 2


def test_running_sum_and_daily_counts_survive_restarts(spark, scratch):
    src = f"{scratch}/in"
    delivery(spark, src, "part-1", "incoming/2026/03/14/a.nq", FILE_A, T0)
    run_lines(spark, src, f"{scratch}/sum", feeds.start_wingspan_sum)
    run_lines(spark, src, f"{scratch}/days", feeds.start_daily_counts)
    delivery(spark, src, "part-2", "incoming/2026/03/13/b.nq", FILE_B, T0 + datetime.timedelta(days=2))
    run_lines(spark, src, f"{scratch}/sum", feeds.start_wingspan_sum)
    run_lines(spark, src, f"{scratch}/days", feeds.start_daily_counts)
    sums = {(r.s, r.g): (r.total, r.n) for r in feeds.wingspan_sum_result(spark, f"{scratch}/sum").collect()}
    assert sums == {("urn:k1", "urn:c1-mod"): (22, 3), ("urn:k2", "urn:c2-mod"): (1, 1)}
    days = {str(r.day): (r.n_valid, r.n_malformed, r.n_files)
            for r in feeds.daily_counts_result(spark, f"{scratch}/days").collect()}
    assert days == {"2026-03-14": (2, 1, 1), "2026-03-13": (2, 0, 1)}


# Made-up TriG documents arriving in two deliveries.
DOC = "@prefix ex: <http://ex.org/> .\nex:g { ex:s ex:p \"v\" . _:b ex:p ex:o . }\n"


def test_trig_stream_keeps_each_quad_once(spark, scratch):
    src, out = f"{scratch}/docs", f"{scratch}/out"

    def deliver(name, rows):
        spark.createDataFrame(rows, TRIG_SCHEMA).coalesce(1).write.parquet(f"{src}/{name}")

    def run():
        docs = feeds.read_trig_stream(spark, src, max_files_per_trigger=1)
        feeds.run_to_end(feeds.start_trig_convert(docs, out))

    deliver("part-1", [(1, "a.trig", DOC, T0), (2, "bad.trig", DOC[:-5], T0)])
    run()
    deliver("part-2", [(3, "a-resent.trig", DOC, T0)])
    run()
    lines = [r.line for r in feeds.trig_convert_result(spark, out).collect()]
    assert lines.count('<http://ex.org/s> <http://ex.org/p> "v" <http://ex.org/g> .') == 1
    assert sum(1 for x in lines if x.startswith("_:")) == 2
    assert [r.doc_id for r in feeds.trig_quarantine(spark, out).collect()] == [2]
