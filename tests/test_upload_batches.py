"""CSV bodies are split a few at a time, whatever the size of the batches that arrive."""

from __future__ import annotations

import pyarrow as pa

from tablesift.sources import uploads


def test_split_fields_of_few_bodies_are_held_at_a_time():
    # Made-up files: small ones, one that is larger than the bound, one without a body.
    bodies = ["a,b\n" + "1,2\n" * 50_000] * 30 + ["a\n" + "7\n" * 2_000_000, None, "", "a\n1\n"]
    batch = pa.RecordBatch.from_pydict({"file_id": list(range(len(bodies))), "body": bodies})
    parts = list(uploads._few_bodies(iter([batch, batch.slice(31)])))
    assert pa.Table.from_batches(parts).to_pydict() == {
        "file_id": [*range(len(bodies)), 31, 32, 33], "body": bodies + bodies[31:]}
    for part in parts:
        before_last = sum(len(b or "") for b in part.column("body").to_pylist()[:-1])
        assert before_last < uploads.SPLIT_BYTES


def test_split_uploads_keeps_every_file(spark):
    # Made-up uploads.
    files = [(1, "a.csv", "x,x\n1,2\n3\n"), (2, "b.CSV", None), (3, "c.xlsx", "x\n1\n"),
             (4, None, "x\n1\n"), (None, "d.csv", '"p"",q"\n\n"1\n2"\n'), (1, "a.csv", "x,x\n1,2\n3\n")]
    found = uploads.split_uploads(spark.createDataFrame(
        files, "file_id bigint, file_name string, body string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "a.csv", "csv", ["x", "x.1"], [["1", "2"], ["3"]], 2),
        (1, "a.csv", "csv", ["x", "x.1"], [["1", "2"], ["3"]], 2),
        (2, "b.CSV", "csv", [], [], 0), (3, "c.xlsx", "xlsx", [], [], 0),
        (4, None, None, [], [], 0), (None, "d.csv", "csv", ['p",q'], [["1\n2"]], 1)], key=str)
