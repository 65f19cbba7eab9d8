import csv
import re

from pyspark.sql import types as T

from ridgeline.plans import csv_exports
from ridgeline.sources import csv_lines
from ridgeline.sources.tables import read_table

LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                            T.StructField("line", T.StringType())])
INT_RANGE = {"int": 2 ** 31, "bigint": 2 ** 63}


def brute_force(lines):
    """Parse exports one line at a time with Python's csv module."""
    files: dict[str, dict[int, str]] = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    rows, bad = {}, {}
    for f, content in files.items():
        if 1 not in content:
            continue
        header = next(csv.reader([content[1].rstrip("\r").lstrip("\ufeff")]))
        for n, line in content.items():
            text = line[:-1] if line.endswith("\r") else line
            if n == 1 or text == "":
                continue
            fields = [v if v != "" else None for v in next(csv.reader([text]))]
            if len(fields) != len(header):
                bad[(f, n)] = "field_count"
                continue
            rec = dict(zip(header, fields))
            ok = True
            for c, t in csv_lines.BANK_TYPES.items():
                v = rec.get(c)
                if v is None:
                    continue
                if not re.fullmatch(r"[+-]?[0-9]+", v) or not -INT_RANGE[t] <= int(v) < INT_RANGE[t]:
                    ok = False
                    continue
                rec[c] = int(v)
            if not ok:
                bad[(f, n)] = "bad_number"
                continue
            rows[(f, n)] = tuple(rec.get(c) for c in csv_lines.BANK_COLUMNS)
    return rows, bad


def _compare(spark, lines_df):
    rows, bad = csv_lines.ingest(lines_df)
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in csv_lines.BANK_COLUMNS) for r in rows.collect()}
    got_bad = {(r["file_name"], r["line_no"]): r["reason"] for r in bad.collect()}
    want, want_bad = brute_force([tuple(r) for r in lines_df.collect()])
    assert got == want
    assert got_bad == want_bad
    return got, got_bad


def test_ingest_matches_brute_force(spark, sf001):
    got, bad = _compare(spark, read_table(spark, sf001, "bank_csv_lines"))
    assert len(got) > 1000 and set(bad.values()) == {"field_count", "bad_number"}


def test_ingest_on_odd_rows(spark, odd):
    _compare(spark, read_table(spark, odd, "bank_csv_lines"))


def test_headers_quotes_and_quarantine(spark):
    # Made-up export lines covering each parsing rule.
    h1 = "\ufeffid,age,job,marital,education,default,balance,housing,loan,contact,day,month,duration,campaign,pdays,previous,poutcome,deposit\r"
    h2 = "deposit,id,age,job,marital,education,default,balance,housing,loan,contact,day,month,duration,campaign,pdays,previous,poutcome"
    lines = [
        ("a.csv", 1, h1),
        ("a.csv", 2, '1,30,"admin, senior",single,primary,no,100,no,no,cellular,5,may,60,1,-1,0,unknown,yes\r'),
        ("a.csv", 3, ""),
        ("a.csv", 4, '2,31," say ""hi""",single,primary,no,NA,no,no,cellular,5,may,60,1,-1,0,unknown,no'),
        ("a.csv", 5, "3,32,admin,single"),
        ("a.csv", 6, "4,,admin,single,primary,no,-5,no,no,cellular,5,may,250s,1,-1,0,unknown,no"),
        ("a.csv", 7, "5,+7,admin,single,primary,no,99999999999,no,no,cellular,5,may,1,1,-1,0,unknown,no"),
        ("b.csv", 2, "yes,9,40,Admin,married,secondary,no,7,yes,no,telephone,1,jan,10,2,3,1,failure"),
        ("b.csv", 1, h2),
    ]
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    got, bad = _compare(spark, df)
    assert got[("a.csv", 2)][2] == "admin, senior" and got[("a.csv", 2)][17] == "yes"
    assert bad == {("a.csv", 4): "bad_number", ("a.csv", 5): "field_count", ("a.csv", 6): "bad_number",
                   ("a.csv", 7): "bad_number"}
    assert got[("b.csv", 2)][:4] == (9, 40, "Admin", "married") and got[("b.csv", 2)][17] == "yes"


def test_scan_infers_types_over_all_files(spark, sf001):
    out = csv_lines.scan(read_table(spark, sf001, "bank_csv_lines"), csv_lines.BANK_COLUMNS)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["id"] == "bigint" and types["age"] == "int"
    assert types["balance"] == "string" and types["duration"] == "string" and types["job"] == "string"


def test_ingest_writes_both_tables_and_a_rerun_adds_no_rows(spark, sf001, scratch):
    rows, bad = csv_lines.ingest(read_table(spark, sf001, "bank_csv_lines"))
    for run in ("first", "second"):
        got = csv_exports.bank_csv_ingest(spark, sf001, f"{scratch}/{run}")
        contacts = spark.read.parquet(f"{scratch}/{run}/contacts")
        assert got.count() == contacts.count() == rows.count()
        assert contacts.exceptAll(rows).isEmpty()
        assert spark.read.parquet(f"{scratch}/{run}/quarantine").exceptAll(bad).isEmpty()
        assert spark.read.parquet(f"{scratch}/{run}/quarantine").count() == bad.count()
