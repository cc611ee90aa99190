"""Export files and report files: reading, round trips and write rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sessionlytics.operators import lines as line_ops
from sessionlytics.operators import referrals
from sessionlytics.plans import exports, reports
from sessionlytics.sources import reports as report_files
from sessionlytics.sources.exports import export_files_in_range, read_export_files, write_line_files
from tests.sessions_fixture import session, sessions_df

MIDNIGHT = 1470294000


def export_line(i: int, start: int, quoted: bool = False) -> str:
    """A made-up session line."""
    vst = f'"{start}"' if quoted else str(start)
    return (
        f'{{"visitStartTime": {vst}, "fullVisitorId": "{i:019d}", '
        '"device": {"browser": "Chrome", "operatingSystem": "Linux"}, '
        '"geoNetwork": {"country": "Peru"}, '
        '"trafficSource": {"source": "example.com", "referralPath": null}, '
        f'"hits": [{{"time": 0, "page": {{"pagePath": "/p{i}"}}}}]}}'
    )


def write_file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def written_files(out):
    """Lines of the text file of each input file; fails where it has several."""
    found = []
    for folder in sorted(d for d in os.listdir(out) if d.startswith("path=")):
        (part,) = [p for p in os.listdir(os.path.join(out, folder)) if p.startswith("part-")]
        with open(os.path.join(out, folder, part), encoding="utf-8") as f:
            found.append(f.read().splitlines())
    return found


def test_line_numbers_across_splits(spark, out_dir):
    lines = [export_line(i, MIDNIGHT + i) for i in range(1, 1051)]
    write_file(out_dir, "ga_sessions_20160804.json", lines)
    write_file(out_dir, "ga_sessions_20160805.json", lines[:120])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        read = read_export_files(spark, out_dir)
        assert read.rdd.getNumPartitions() > 7
        got = {(os.path.basename(r.path), r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 1170
    assert all(got[("ga_sessions_20160804.json", i + 1)] == lines[i] for i in range(1050))
    assert all(got[("ga_sessions_20160805.json", i + 1)] == lines[i] for i in range(120))


def test_systematic_sample_of_files(spark, out_dir):
    src = os.path.join(out_dir, "in")
    os.makedirs(src)
    lines = [export_line(i, MIDNIGHT + i) for i in range(1, 1051)]
    write_file(src, "ga_sessions_20160804.json", lines)
    sample = line_ops.systematic_sample(read_export_files(spark, src), 100)
    assert [r.line_no for r in sample.orderBy("line_no").collect()] == list(range(100, 1001, 100))
    write_line_files(sample.repartition(3), os.path.join(out_dir, "out"), ["line_no"])
    assert written_files(os.path.join(out_dir, "out")) == [[lines[i - 1] for i in range(100, 1001, 100)]]


def test_validation_reasons(spark):
    # Made-up lines: one valid, one quoted start time, and one per rejection reason.
    rows = [
        ("f/ga_sessions_20160804.json", 1, export_line(1, MIDNIGHT)),
        ("f/ga_sessions_20160804.json", 2, export_line(2, MIDNIGHT, quoted=True) + " \r"),
        ("f/ga_sessions_20160804.json", 3, "   \r"),
        ("f/ga_sessions_20160804.json", 4, export_line(4, MIDNIGHT)[:50]),
        ("f/ga_sessions_20160804.json", 5, '{"fullVisitorId": "1"}'),
        ("f/ga_sessions_20160804.json", 6, '{"visitStartTime": 1.5}'),
        ("f/ga_sessions_20160804.json", 7, "[1, 2]"),
        ("f/ga_sessions_20160804.json", 8, "{'visitStartTime': 1470294000}"),
        ("f/ga_sessions_20160804.json", 9, '{"visitStartTime": 1470294000, "x": NaN}'),
        ("f/ga_sessions_20160804.json", 10, '{"visitStartTime": 1470294000} trailing'),
        ("f/ga_sessions_20160804.json", 11, '{"device": "x", "visitStartTime": 1470294000, "geoNetwork": {"country": "Peru"}}'),
        ("f/ga_sessions_20160804.json", 12, '{"device": "x", "visitStartTime": 1470294000, "hits": [{"time": 0'),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    parsed = line_ops.parse_lines(df)
    reasons = {r.line_no: r.reason for r in parsed.select("line_no", "reason").collect()}
    assert reasons == {
        1: None,
        2: None,
        3: "empty",
        4: "malformed",
        5: "no_start_time",
        6: "no_start_time",
        7: "malformed",
        8: "malformed",
        9: "malformed",
        10: "malformed",
        11: None,
        12: "malformed",
    }
    valid = {r.line_no: r for r in line_ops.valid_sessions(parsed).collect()}
    assert valid[1].visitStartTime == valid[2].visitStartTime == MIDNIGHT
    assert valid[2].fullVisitorId == "0000000000000000002"
    assert valid[11].device is None and valid[11].geoNetwork.country == "Peru"
    assert valid[11].visitStartTime == MIDNIGHT


def test_file_names_select_days(spark):
    rows = [
        ("a/ga_sessions_20160803.json", 1, "x"),
        ("b/ga_sessions_20160804.json", 1, "x"),
        ("ga_sessions_20160805.json", 1, "x"),
        ("c/ga_sessions_20160806.json", 1, "x"),
        ("c/other_20160804.json", 1, "x"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    kept = sorted(r.path for r in line_ops.select_files(df, "20160804", "20160805").collect())
    assert kept == ["b/ga_sessions_20160804.json", "ga_sessions_20160805.json"]


def test_csv_round_trip_keeps_awkward_values(spark, out_dir):
    # Made-up report rows with values CSV writers tend to damage.
    rows = [
        ("01", "/a,b", 1),
        ("02", 'say "hi"', 2),
        ("03", "  padded  ", 3),
        ("04", "", 4),
        ("05", None, 5),
        ("06", "größe/über", 6),
        ("07", "/x?q=" + "y" * 600, 7),
        ("08", "two\nlines", 8),
    ]
    df = spark.createDataFrame(rows, "date string, pagePath string, count long")
    report_files.write_report_csv(df, out_dir, "popular_page", "20160804")
    parts = [f for f in os.listdir(os.path.join(out_dir, "popular_page20160804")) if f.endswith(".csv")]
    assert len(parts) == 1
    back = report_files.read_report_csv(spark, out_dir, "popular_page", "20160804")
    assert sorted(back.collect(), key=lambda r: r.date) == sorted(df.collect(), key=lambda r: r.date)
    with pytest.raises(Exception):
        report_files.write_report_csv(df, out_dir, "popular_page", "20160804")
    report_files.write_report_csv(df, out_dir, "popular_page", "20160804", overwrite=True)


def test_flow_document_round_trip_keeps_nulls(spark, out_dir):
    rows = [session(1, MIDNIGHT, hits=[(0, None)]), session(2, MIDNIGHT, source="s", referral="/r")]
    doc = referrals.referral_flow_document(sessions_df(spark, rows), "20160804")
    report_files.write_flow_json(doc, out_dir, "20160804")
    with open(os.path.join(out_dir, "referral_path20160804.json"), encoding="utf-8") as f:
        text = f.read()
    assert sorted(n for n in os.listdir(out_dir) if not n.startswith(".")) == ["referral_path20160804.json"]
    assert '"name":null' in text.replace(" ", "")
    with pytest.raises(FileExistsError):
        report_files.write_flow_json(doc, out_dir, "20160804")
    report_files.write_flow_json(doc, out_dir, "20160804", overwrite=True)
    parsed = json.loads(text)
    assert parsed["nodes"][-2:] == [{"name": "other source"}, {"name": "other target"}]
    back = report_files.read_flow_json(spark, out_dir, "20160804")
    assert back.collect() == doc.collect()
    links = report_files.flow_links(back).collect()
    names = [n.name for n in report_files.flow_nodes(back).orderBy("position").collect()]
    for link in links:
        assert names[link.source_pos - 1] == link.source
        assert names[link.target_pos - 1] == link.target


def test_daily_job_from_files(spark, out_dir):
    src = os.path.join(out_dir, "exports")
    os.makedirs(src)
    write_file(src, "ga_sessions_20160804.json", [export_line(i, MIDNIGHT + 60 * i) for i in range(5)] + [""])
    write_file(src, "ga_sessions_20160805.json", [export_line(9, MIDNIGHT - 30)])
    lines = read_export_files(spark, src)
    out = os.path.join(out_dir, "reports")
    summary = exports.daily_reports(
        spark, None, start="20160801", stop="20160804", out_root=out, lines=lines
    )
    got = {r.report: (r.rows, r.total) for r in summary.collect()}
    assert got == {"visit_per_hour": (1, 5), "visitor_per_hour": (1, 5), "referral_path": (5, 5)}
    with pytest.raises(FileExistsError):
        exports.daily_reports(spark, None, start="20160801", stop="20160804", out_root=out, lines=lines)
    again = exports.daily_reports(
        spark, None, start="20160801", stop="20160805", out_root=out, lines=lines, overwrite=True
    )
    # The only line of the 0805 file started on 0803, so day 0805 is empty.
    assert {r.report: r.rows for r in again.collect()} == {
        "visit_per_hour": 0,
        "visitor_per_hour": 0,
        "referral_path": 0,
    }


def test_sort_by_start_time(spark):
    rows = [
        ("f/ga_sessions_20160804.json", 1, export_line(3, MIDNIGHT + 5) + "  "),
        ("f/ga_sessions_20160804.json", 2, export_line(1, MIDNIGHT + 9)),
        ("f/ga_sessions_20160804.json", 3, "not json"),
        ("f/ga_sessions_20160804.json", 4, export_line(2, MIDNIGHT + 5)),
        ("g/ga_sessions_20160804.json", 1, export_line(7, MIDNIGHT)),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    out = line_ops.sort_by_start_time(line_ops.parse_lines(df)).orderBy("path", "position").collect()
    assert [(r.path[0], r.position) for r in out] == [("f", 1), ("f", 2), ("f", 3), ("g", 1)]
    assert out[0].line == export_line(2, MIDNIGHT + 5)
    assert out[1].line == export_line(3, MIDNIGHT + 5)
    assert out[2].line == export_line(1, MIDNIGHT + 9)


def test_messages_keep_original_bytes(spark):
    line = export_line(1, MIDNIGHT) + "  "
    df = spark.createDataFrame([("f/ga_sessions_20160804.json", 1, line)], "path string, line_no long, line string")
    msgs = line_ops.session_messages(line_ops.parse_lines(df))
    msg = msgs.select("value", F.unix_seconds("timestamp").alias("t")).first()
    assert bytes(msg.value).decode("utf-8") == line
    assert msg.t == MIDNIGHT


def test_files_selected_by_name_before_reading(spark, out_dir):
    for sub, day in (("a", "20160803"), ("a", "20160804"), ("b/c", "20160805"), ("b", "20160806")):
        os.makedirs(os.path.join(out_dir, sub), exist_ok=True)
        write_file(os.path.join(out_dir, sub), f"ga_sessions_{day}.json", [export_line(1, MIDNIGHT)])
    write_file(out_dir, "notes_20160804.json", ["not an export"])
    picked = export_files_in_range(spark, out_dir, "20160804", "20160805")
    assert [p.rsplit("/", 2)[-2:] for p in picked] == [["a", "ga_sessions_20160804.json"], ["c", "ga_sessions_20160805.json"]]
    assert read_export_files(spark, picked).count() == 2
    empty = read_export_files(spark, [])
    assert empty.count() == 0 and empty.columns == ["path", "line_no", "line"]


def test_sorted_files_written_in_order(spark, out_dir):
    rng = __import__("random").Random(11)
    starts = [MIDNIGHT + rng.randint(0, 5000) for _ in range(400)]
    lines = [export_line(i, t) for i, t in enumerate(starts)]
    rows = [("f/ga_sessions_20160804.json", i + 1, line) for i, line in enumerate(lines)]
    rows += [("g/ga_sessions_20160804.json", 1, export_line(9, MIDNIGHT))]
    df = spark.createDataFrame(rows, "path string, line_no long, line string").repartition(5)
    parsed = line_ops.parse_lines(df)
    tagged = line_ops.sorted_valid_lines(parsed)
    out = os.path.join(out_dir, "sorted")
    write_line_files(tagged, out, ["visitStartTime", "line"])
    text, other = written_files(out)
    assert text == [line for _, line in sorted(zip(starts, lines))]
    assert other == [export_line(9, MIDNIGHT)]
    positions = line_ops.sort_by_start_time(parsed, tagged).where("path like 'f/%'").orderBy("position")
    assert [r.line for r in positions.collect()] == text


def test_any_text_survives_a_report_file(spark, out_dir):
    texts = ["\ue000", "", None, "empty-", " ", '"', "a\nb", "\x00"]
    report_files.write_report_csv(spark.createDataFrame([("d", t, 1) for t in texts], "date string, pagePath string, count long"), out_dir, "popular_page", "1")
    found = [r["pagePath"] for r in report_files.read_report_csv(spark, out_dir, "popular_page", "1").collect()]
    assert sorted(found, key=str) == sorted(texts, key=str)


def test_flow_jobs_leave_their_files(spark, sf_small, out_dir):
    document = reports.referral_flow_document(spark, sf_small, out_root=f"{out_dir}/a").first()
    assert os.path.isfile(f"{out_dir}/a/referral_path{reports.REPORT_DAY}.json")
    reports.flow_json_scan(spark, sf_small, out_root=f"{out_dir}/b").collect()
    nodes = report_files.read_report_csv(spark, f"{out_dir}/b", "referral_nodes", reports.REPORT_DAY).orderBy("position")
    assert [r["name"] for r in nodes.collect()] == [n["name"] for n in document["nodes"]]
