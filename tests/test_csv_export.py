"""The export reader against Python's csv module, on built files with odd rows and on sf0.01."""

from __future__ import annotations

import csv
import io
import os
import random
from collections import defaultdict

import duckdb

from wordtide.sources.csv_export import POST_CSV_COLUMNS, export_file_audit, read_posts_csv, records

HEADER_A = "text,date,user_name"
# Made-up export lines for the test: quoted line breaks, doubled and bare quotes, CRLF ends,
# a byte-order mark, blank lines, and records with a field too few or too many.
FILE_A = [
    HEADER_A,
    '"line one', 'line two",2020-07-25 10:00:00,u1',
    '"say ""hi"", ok",2020-07-25 11:00:00,u2',
    'bare "quote" inside,2020-07-26,u3',
    '',
    ',2020-07-27,u4',
    'too,few',
    'too,many,fields,here',
    '"multi',
    '',
    'blank inside",2020-07-28,u5',
    '"a""b"tail,2020-07-29,',
]
FILE_B = ["﻿date,text\r", "2020-08-01,\"x,y\"\r", "2020-08-02,plain\r", "\r"]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def _python_records(files):
    out = {}
    for name, ls in files.items():
        ls = [x[:-1] if x.endswith("\r") else x for x in ls]
        header = ls[0].lstrip("﻿").split(",")
        n = 0
        for rec in csv.reader(io.StringIO("\n".join(ls[1:]))):
            if not rec:
                continue
            n += 1
            if len(rec) == len(header):
                out[(name, n)] = tuple((rec[header.index(c)] or None) if c in header else None
                                       for c in POST_CSV_COLUMNS)
    return out


def _spark_records(df):
    return {(r.file_name, r.record_no): tuple((r[c] or None) for c in POST_CSV_COLUMNS) for r in df.collect()}


def test_built_files_match_python_csv(spark):
    files = {"a.csv": FILE_A, "b.csv": FILE_B}
    got = _spark_records(read_posts_csv(_lines(spark, files)))
    assert got == _python_records(files)
    assert got[("a.csv", 1)][POST_CSV_COLUMNS.index("text")] == "line one\nline two"
    assert got[("a.csv", 2)][POST_CSV_COLUMNS.index("text")] == 'say "hi", ok'


def test_empty_fields_are_null_and_quoted_empty_is_text(spark):
    df = read_posts_csv(_lines(spark, {"c.csv": ["text,date", ',2020-07-01', '"",2020-07-02']}))
    got = {r.record_no: r.text for r in df.collect()}
    assert got == {1: None, 2: ""}


def test_audit(spark):
    audit = {r.file_name: r for r in export_file_audit(_lines(spark, {"a.csv": FILE_A, "b.csv": FILE_B})).collect()}
    a, b = audit["a.csv"], audit["b.csv"]
    assert (a.n_lines, a.has_bom, a.crlf, a.n_records, a.n_malformed) == (13, False, False, 8, 2)
    assert (b.header, b.has_bom, b.crlf, b.n_records, b.n_malformed) == (["date", "text"], True, True, 2, 0)


def test_sf_exports_match_python_csv(spark, sf_dir):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{os.path.join(sf_dir, 'export_lines.parquet')}'").fetchall()
    files = defaultdict(list)
    for f, n, line in sorted(rows, key=lambda r: (r[0], r[1])):
        files[f].append(line)
    lines = spark.read.parquet(os.path.join(sf_dir, "export_lines.parquet"))
    assert _spark_records(read_posts_csv(lines)) == _python_records(files)


def test_csv_file_reader_dialects(spark, tmp_path):
    from wordtide.sources.csv_files import read_posts_csv_files
    # A made-up export file: one post with a quoted line break, one with doubled quotes.
    (tmp_path / "posts.csv").write_text(
        'user,date,text,src\nu,2020-07-25 10:00:00,"line one\nline two",web\n'
        'u,2020-07-25 11:00:00,"say ""hi"", ok",web\n')
    default = read_posts_csv_files(spark, str(tmp_path)).collect()
    multi = read_posts_csv_files(spark, str(tmp_path), multiline=True).collect()
    assert len(default) == 3 and default[0].text == "line one"
    assert [r.text for r in multi] == ["line one\nline two", 'say "hi", ok']


FIELD = __import__("hypothesis").strategies.text(alphabet='ab ,"\n\'x', max_size=8)


def test_random_records_round_trip(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(records=st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=1, max_size=6))
    def check(records):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n").writerows([("text", "date", "user_name")] + list(records))
        lines = buf.getvalue().split("\n")[:-1]
        files = {"r.csv": lines}
        assert _spark_records(read_posts_csv(_lines(spark, files))) == _python_records(files)

    check()


def test_default_dialect_equals_the_file_reader_and_quarantine_lists_bad_records(spark, tmp_path):
    from wordtide.sources.csv_export import malformed_records, read_posts_csv_default
    from wordtide.sources.csv_files import read_posts_csv_files
    lines = _lines(spark, {"a.csv": FILE_A})
    default = {r.line_no: r for r in read_posts_csv_default(lines).collect()}
    (tmp_path / "a.csv").write_text("\n".join(FILE_A) + "\n")
    read = read_posts_csv_files(spark, str(tmp_path)).collect()
    assert [(r.text, r.date, r.user_name) for _, r in sorted(default.items())] == [
        (r.text, r.date, r.user_name) for r in read]
    assert 6 not in default  # blank line
    bad = sorted((r.record_no, r.line_no, r.n_fields, r.n_header) for r in malformed_records(lines).collect())
    assert bad == [(5, 8, 2, 3), (6, 9, 4, 3)]


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    from wordtide.sources.csv_files import read_posts_csv_files
    (tmp_path / "a.csv").write_text("text,date\nmask,2020-07-01\n")
    (tmp_path / "b.csv").write_text("date,user,text\n2020-07-02,u,wear\n")
    got = sorted((r.text, r.date, r.user) for r in read_posts_csv_files(spark, str(tmp_path)).collect())
    assert got == [("mask", "2020-07-01", None), ("wear", "2020-07-02", "u")]


def test_records_across_blocks_of_lines(spark):
    rng = random.Random(21)
    # Made-up lines with quotes anywhere, so that quoted fields begin, end and go on across blocks.
    pieces = ['"', '""', ",", "a", "b,c", '"x"', ',"open', 'shut",', "", "plain"]
    files = {f"{k}.csv": ["a,b"] + ["".join(rng.choices(pieces, k=rng.randint(0, 4))) for _ in range(60)] for k in range(12)}
    lines = _lines(spark, files).cache()
    whole = sorted(map(str, records(lines).collect()))
    assert whole and all(sorted(map(str, records(lines, size).collect())) == whole for size in (1, 7))
    # Python's reader agrees on where records of well-formed files begin.
    good = {"g.csv": ["a,b"] + [x for i in range(40) for x in ('"one', f'two",{i}', "", f"{i},three")]}
    found = _spark_records(read_posts_csv(_lines(spark, {"g.csv": ["text,date"] + good["g.csv"][1:]})))
    assert found == _python_records({"g.csv": ["text,date"] + good["g.csv"][1:]})
