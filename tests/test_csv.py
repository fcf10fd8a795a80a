"""CSV snapshots: byte-order mark, quoting, padding and missing tokens."""

from __future__ import annotations

import glob
import math

from jobscope.operators.clean import clean_postings
from jobscope.schemas import RAW_POSTING_SCHEMA
from jobscope.sources.csv import read_clean_csv, read_raw_csv, write_clean_csv, write_raw_csv
from jobscope.sources.snapshots import snapshot_folders

# Made-up raw rows with the awkward values real exports contain.
ROWS = [
    (1, 5, 'Analyst, "Senior"', "Müller & Söhne", " Berlin", 50000.0, 60000.0, "1",
     "2026-07-09T23:30:00Z", "IT", 'Line one\nline "two", with SQL\r\nand a trailing space '),
    (2, 5, "NA", "", "Deutschland", float("nan"), None, "None", "09.07.2026", "unknown", "n/a"),
    (3, 6, "Dev – Köln…", "Unknown", "Köln, Nordrhein-Westfalen", 0.0, None, "0", None, None,
     "Python; C#9 ; ASP.NET €"),
    (4, 6, "  padded  ", "Acme\\Corp", "Hamburg", None, None, "", "2026-01-01", "IT", "back\\slash"),
]


def raw(spark):
    return spark.createDataFrame(ROWS, RAW_POSTING_SCHEMA)


def test_raw_round_trip(spark, workdir):
    folder = f"{workdir}/raw"
    counts = {r["snapshot_id"]: r["rows_written"] for r in write_raw_csv(raw(spark), folder).collect()}
    assert counts == {5: 2, 6: 2}
    files = glob.glob(f"{folder}/rows/*/snapshot_id=*/*.csv")
    assert files
    for f in files:
        with open(f, "rb") as fh:
            head = fh.read(3)
        assert head == b"\xef\xbb\xbf"
    back = {r["ingest_seq"]: r for r in read_raw_csv(spark, folder).collect()}
    assert back[1]["title"] == 'Analyst, "Senior"'
    assert back[1]["location"] == " Berlin"
    assert back[1]["description"] == 'Line one\nline "two", with SQL\r\nand a trailing space '
    assert back[2]["title"] is None and back[2]["company"] is None
    assert back[2]["salary_min"] is None and back[2]["salary_is_predicted"] is None
    assert back[2]["description"] is None
    assert back[3]["title"] == "Dev – Köln…" and back[3]["salary_min"] == 0.0
    assert back[4]["title"] == "  padded  " and back[4]["company"] == "Acme\\Corp"
    assert back[4]["salary_is_predicted"] is None
    assert set(read_raw_csv(spark, folder).columns) >= {"ingest_seq", "snapshot_id"}


def test_rewrite_replaces_only_its_snapshot(spark, workdir):
    folder = f"{workdir}/raw"
    write_raw_csv(raw(spark), folder)
    write_raw_csv(raw(spark).where("snapshot_id = 6 AND ingest_seq = 3"), folder)
    got = sorted(r["ingest_seq"] for r in read_raw_csv(spark, folder).collect())
    assert got == [1, 2, 3]


def test_plain_readers_find_each_snapshot_once(spark, workdir):
    import csv

    folder = f"{workdir}/raw"
    write_raw_csv(raw(spark), folder)
    write_raw_csv(raw(spark).where("snapshot_id = 6"), folder)
    found = {}
    for snapshot, path in snapshot_folders(spark, folder).items():
        for name in glob.glob(f"{path}/*.csv"):
            with open(name, encoding="utf-8-sig", newline="") as file:
                found.setdefault(snapshot, []).extend(row["ingest_seq"] for row in csv.DictReader(file))
    assert {k: sorted(v) for k, v in found.items()} == {5: ["1", "2"], 6: ["3", "4"]}


def test_clean_round_trip_equals_clean(spark, workdir):
    folder = f"{workdir}/clean"
    clean = clean_postings(raw(spark), ["Python", "SQL", "C#", ".NET"])
    texts = {r["ingest_seq"]: r["skills_text"] for r in write_clean_csv(clean, folder).collect()}
    assert texts[1] == "['SQL']" and texts[2] == "[]" and texts[3] == "['Python', 'C#', '.NET']"
    back = sorted(map(tuple, read_clean_csv(spark, folder).collect()), key=lambda r: r[0])
    want = sorted(map(tuple, clean.collect()), key=lambda r: r[0])

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return (math.isnan(a) and math.isnan(b)) or a == b
        return a == b

    assert len(back) == len(want)
    for x, y in zip(back, want):
        assert all(same(a, b) for a, b in zip(x, y)), (x, y)


def test_an_unfinished_write_is_not_seen(spark, workdir):
    from jobscope.sources.snapshots import write_snapshots

    folder = f"{workdir}/raw"
    write_raw_csv(raw(spark), folder)
    # a later write that stopped before its rows were listed
    write_snapshots(raw(spark).where("ingest_seq = 3"), f"{folder}/rows/version=000000002-stopped", "csv")
    assert sorted(r["ingest_seq"] for r in read_raw_csv(spark, folder).collect()) == [1, 2, 3, 4]


def test_another_process_replaces_a_snapshot(spark, workdir):
    import subprocess
    import sys

    folder = f"{workdir}/raw"
    code = (
        "import sys; sys.path[:0] = ['tests', '.']\n"
        "from jobscope.session import build_session\n"
        "from test_csv import raw, write_raw_csv\n"
        "spark = build_session('local[2]')\n"
        f"write_raw_csv(raw(spark), {folder!r})\n"
    )
    root = __file__.rsplit("/tests/", 1)[0]
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, timeout=300)
    write_raw_csv(raw(spark).where("ingest_seq = 3"), folder)
    assert sorted(r["ingest_seq"] for r in read_raw_csv(spark, folder).collect()) == [1, 2, 3]


def test_files_follow_the_data_not_the_tasks(spark, workdir):
    from jobscope.sources.snapshots import write_snapshots

    write_snapshots(raw(spark).repartition(8), f"{workdir}/rows")
    assert len(glob.glob(f"{workdir}/rows/snapshot_id=*/*.parquet")) == 2


def test_skill_terms_with_apostrophes_survive(spark):
    from pyspark.sql import functions as F

    from jobscope.functions.skills import parse_skill_list, skill_list_literal

    lists = [["L'Oreal suite", "SQL"], [], ["C#"], ['say "hi"', "a\\b"]]
    df = spark.createDataFrame([(x,) for x in lists], "skills array<string>")
    back = df.select(parse_skill_list(skill_list_literal(F.col("skills"))).alias("skills")).collect()
    assert [r.skills for r in back] == lists


def test_flags_are_plain_numbers(spark):
    from pyspark.sql import functions as F

    from jobscope.functions.columns import numeric_flag

    df = spark.createDataFrame([(x,) for x in ["1", "0", " 0.0 ", "1d", "1f", "nan", "1e3", "", None]], "flag string")
    assert [r[0] for r in df.select(numeric_flag(F.col("flag"))).collect()] == [True, False, False, None, None, None, True, None, None]
