"""Inputs made up for the test that are easy to misread."""

from __future__ import annotations

from tablesift.functions.lexical import lexical_kind
from tablesift.operators.advice import repair_options
from tablesift.operators.batch_clean import clean_groups
from tablesift.operators.spec import AuditSpec
from tablesift.sources.reports import is_json_object, parse_reports
from tablesift.sources.requests import parsable
from tablesift.sources.uploads import split_body, unique_names


def test_names_are_unique():
    assert unique_names(["x", "x", "x.1", "", "x"]) == ["x", "x.1", "x.1.1", "Unnamed: 3", "x.2"]


def test_long_field_and_open_quote():
    assert split_body("a,b\n" + "y" * 1_000_000 + ",2\n")["widest"] == 2
    assert split_body('a\n"' + "never closed\n" * 20_000)["widest"] == 1


def test_json_objects(spark):
    texts = {'{"a": 1}': True, ' \n{"a": 1, "a": 2}\n': True, '{"a": 1} Hope this helps': False,
             '{"a": 1}, {"b": 2}': False, '{"a": 1}]': False, '{"a": 1}] and more': False,
             '{"a": 1},{"end": "1"}]': False, "[1]": False, '{"a": ': False, "": False, "1": False,
             '"{}"': False, "{}": True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_json_object(df["t"])).collect()} == texts


def test_options_must_be_an_object(spark):
    texts = {'{"cleaning_options": {"amount": "fill_mean"}}': True, '{"cleaning_options": {}}': True,
             '{"cleaning_options": "{\\"amount\\": \\"fill_mean\\"}"}': False, "{}": False,
             '{"cleaning_options": [1]}': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", parsable(df["t"])).collect()} == texts


def test_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("5.0\n",)], "t string")
    assert [r[0] for r in df.select(lexical_kind(df["t"])).collect()] == ["int", "str", "str"]


def test_finding_without_examples(spark):
    report = '{"inconsistencies": [{"column": "c", "count": 1, "examples": []}]}'
    df = spark.createDataFrame([("r", report)], "report_id string, report string")
    assert repair_options(parse_reports(df)).count() == 0


def test_emptied_batch_logs_its_later_steps(spark):
    rows = spark.createDataFrame([(1, 1, None, "a"), (1, 2, None, " b"), (2, 1, 5.0, "c")],
                                 "batch_id bigint, line_no bigint, amount double, region string")
    steps = [("amount", "drop_missing"), ("amount", "fill_mean"), ("region", "fill_mode"),
             ("region", "strip_whitespace")]
    plans = spark.createDataFrame(
        [(1, 10, steps, True), (9, 11, steps, True)],
        "batch_id bigint, request_id bigint, "
        "steps array<struct<column_name string, action string>>, dedupe boolean")
    result = clean_groups(rows, AuditSpec.from_schema(rows.schema, ["amount", "region"]), plans)
    log = [(r.batch_id, r.step, r.action, r.affected, r.rows_before, r.rows_after)
           for r in result.changes.orderBy("batch_id", "step").collect()]
    assert log == [(1, 1, "drop_missing", 2, 2, 0), (1, 2, "fill_mean", 0, 0, 0),
                   (1, 3, "strip_whitespace", None, 0, 0), (1, 4, "yes", 0, 0, 0)]
    assert [r.batch_id for r in result.data.collect()] == [2]
