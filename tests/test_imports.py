"""Loading landed files and importing source files, on lines made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tillroll.plans import imports
from tillroll.plans.imports import import_source_files, load_landed_files
from tillroll.schema import CSV_HEADER, RAW_SCHEMA

DROPS = "drop_file string, dropped_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA)


def drop(name, hour, invoice, quantity=1, description="MUG"):
    when = datetime(2024, 5, 1, hour)
    return (name, when, invoice, "10001", description, quantity, "2024-05-01 08:00:00", 2.5, None, "France")


def test_each_content_is_loaded_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(imports, "LINES_PER_TASK", 2)  # the larger files are written in parts
    first = [drop("a.csv", 1, "1"), drop("a.csv", 1, "2"), drop("a.csv", 1, "2"), drop("_c.csv", 2, "9")]
    later = [
        *(drop("b.csv", 3, i) for i in ("2", "1", "2")),
        *(drop("d.csv", 4, i) for i in ("1", "1", "2")),
        drop("e.csv", 5, "C5", -1),
        drop("f.csv", 5, None, description="5"),
        drop("g.csv", 6, "5", description=None),
        drop("h.csv", 7, "5", description=None),
    ]
    folder = str(tmp_path / "store")

    def run(lines):
        found = load_landed_files(spark.createDataFrame(lines, DROPS), folder)
        return {r.drop_file: (r.status, r.lines, r.revenue) for r in found.collect()}

    def stored():
        return spark.read.parquet(f"{folder}/lines").groupBy("drop_file").count().collect()

    assert run(first) == {"a.csv": ("loaded", 3, Decimal("7.50")), "_c.csv": ("unfinished", 1, Decimal("2.50"))}
    want = {
        "a.csv": ("loaded", 3, Decimal("7.50")),
        "_c.csv": ("unfinished", 1, Decimal("2.50")),
        "b.csv": ("resent", 3, Decimal("7.50")),
        "d.csv": ("loaded", 3, Decimal("7.50")),
        "e.csv": ("loaded", 1, Decimal("0.00")),
        "f.csv": ("loaded", 1, Decimal("0.00")),
        "g.csv": ("loaded", 1, Decimal("2.50")),
        "h.csv": ("resent", 1, Decimal("2.50")),
    }
    for _ in range(2):
        assert run(first + later) == want
        assert dict(stored()) == {"a.csv": 3, "d.csv": 3, "e.csv": 1, "f.csv": 1, "g.csv": 1}


def test_faulty_lines_are_kept_apart(spark, tmp_path):
    lines = [
        (CSV_HEADER, None),
        ('1,10001,"MUG, ""BLUE""",2,2024-05-01 08:00:00,2.5,7,France', None),
        (" 1 ,10001,,,,,,", None),
        ("   ", None),
        ("\t", None),
        ("1,10001,MUG,2,2024-05-01 08:00:00", "field_count"),
        ("1,10001,MUG,2,2024-05-01 08:00:00,2.5,7,France,", "field_count"),
        ("1,10001,MUG,12a,never,2.5,7,France", "bad_number"),
        ("1,10001,MUG,2,2024-05-01 08:00:00,2.5,7.0,France", "bad_number"),
        ("1,10001,MUG,2,2024-02-30 08:00:00,2.5,7,France", "bad_date"),
    ]
    rows = [("x.csv", i, line) for i, (line, _) in enumerate(lines, 1)]
    text = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = import_source_files(text, str(tmp_path / "import")).collect()
    assert {(r.line_no, r.reason, r.line) for r in got} == {(i, why, line) for i, (line, why) in enumerate(lines, 1) if why}
    kept = spark.read.parquet(str(tmp_path / "import/lines")).collect()
    assert {(r.invoice_no, r.description, r.line_total) for r in kept} == {("1", 'MUG, "BLUE"', Decimal("5.00")), ("1", None, None)}
