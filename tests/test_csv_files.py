"""Reading CSV files from disk into a typed table, and writing it back."""

from __future__ import annotations

from tablesift.sources.csv_export import read_csv_text as read_back
from tablesift.sources.csv_export import write_csv
from tablesift.sources.csv_files import read_csv_table

# A small file with the awkward parts of real uploads: a repeated and a blank
# header, a missing-token, a blank line, a quoted comma with doubled quotes,
# padded text and values like 1d that are not numbers.
RAW = (
    'id,note,qty,day,flag,v,v,\n'
    '1," a ",NA,2024-01-01,True,1d,1,x\n'
    '\n'
    '2,"say ""hi"", ok",3,2024-01-02,False,2d,2,y\n'
    '3,None,4,2024-01-03,True,3d,3,z\n'
)


def test_read_typed_csv(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(RAW)
    df = read_csv_table(spark, str(path))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"), ("note", "string"), ("qty", "double"), ("day", "string"),
        ("flag", "boolean"), ("v", "string"), ("v.1", "bigint"), ("Unnamed: 7", "string")]
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [r.note for r in rows] == [" a ", 'say "hi", ok', None]
    assert [r.qty for r in rows] == [None, 3.0, 4.0]
    assert [r.flag for r in rows] == [True, False, True]


def test_round_trip_keeps_values(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(RAW)
    df = read_csv_table(spark, str(path))
    out = str(tmp_path / "out")
    write_csv(df, out)
    back = read_back(spark, out, df.columns)
    notes = sorted((r["note"] or "<null>") for r in back.collect())
    assert notes == sorted([" a ", 'say "hi", ok', "<null>"])
    assert back.count() == 3
