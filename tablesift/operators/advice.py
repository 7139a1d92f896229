"""Advice around reports: repair menus, model briefs and model replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.functions.text import strip_ws
from tablesift.sources.reports import is_json_object

# Repairs offered per finding kind, in menu order.  Whitespace findings are
# inconsistencies whose first example mentions white space; other
# inconsistencies (mixed types) offer nothing.
REPAIR_MENU = {
    "missing": ("drop_missing", "fill_mean", "fill_median", "fill_mode"),
    "outlier": ("cap_outliers", "remove_outliers"),
    "whitespace": ("strip_whitespace",),
    "duplicate": ("remove_duplicates",),
}

# Advice given when a model reply is not a JSON object.
STOCK_RECOMMENDATIONS = (
    "Review the data quality issues identified above",
    "Address missing values first",
    "Remove or cap outliers based on business context",
)
# Explanation used when a JSON reply has no explanation.
NO_EXPLANATION = "Unable to generate explanation"

REPLY_SCHEMA = ("explanation string, recommendations array<string>, "
                "cleaning_suggestions map<string,string>")


def _menu(kind: str) -> Column:
    return F.array(*[F.lit(a) for a in REPAIR_MENU[kind]])


def repair_options(parsed: DataFrame) -> DataFrame:
    """Repairs a user may pick for each finding of each parsed report."""
    p = F.col("parsed")
    missing = F.transform(F.coalesce(p["missing_values"], F.array()),
                          lambda e: F.struct(F.lit("missing").alias("kind"),
                                             e["column"].alias("column_name"),
                                             _menu("missing").alias("actions")))
    outliers = F.transform(F.coalesce(p["outliers"], F.array()),
                           lambda e: F.struct(F.lit("outlier").alias("kind"),
                                              e["column"].alias("column_name"),
                                              _menu("outlier").alias("actions")))
    padded = F.transform(
        F.filter(F.coalesce(p["inconsistencies"], F.array()),
                 lambda e: F.lower(F.coalesce(F.get(e["examples"], F.lit(0)), F.lit(""))).contains(
                     "whitespace")),
        lambda e: F.struct(F.lit("inconsistency").alias("kind"),
                           e["column"].alias("column_name"),
                           _menu("whitespace").alias("actions")))
    dups = F.when(F.coalesce(p["duplicates"]["total_duplicates"], F.lit(0)) > 0,
                  F.array(F.struct(F.lit("duplicate").alias("kind"),
                                   F.lit(None).cast("string").alias("column_name"),
                                   _menu("duplicate").alias("actions")))
                  ).otherwise(F.array())
    findings = parsed.select("report_id", F.explode(F.concat(
        missing, outliers, padded, dups)).alias("f"))
    return findings.select("report_id", "f.kind", "f.column_name",
                           F.explode("f.actions").alias("action")).distinct()


def insight_briefs(parsed: DataFrame) -> DataFrame:
    """One text brief per parsed report for an advice model.

    The brief states the file name, shape and score and carries the four
    finding groups as JSON taken verbatim from the report; column statistics
    and charts are left out.
    """
    p = F.col("parsed")
    filename = F.coalesce(p["filename"], F.lit("Unknown"))
    rows = F.coalesce(p["total_rows"], F.lit(0)).cast("bigint")
    cols = F.coalesce(p["total_columns"], F.lit(0)).cast("int")
    score = F.coalesce(p["quality_score"], F.lit(0.0)).cast("double")

    def raw(path: str, empty: str) -> Column:
        return F.coalesce(F.get_json_object(F.col("report"), f"$.{path}"),
                          F.lit(empty))

    brief = F.concat(
        F.lit("Review this data quality audit and answer in JSON with the keys "
              "explanation (text), recommendations (list of texts) and "
              "cleaning_suggestions (column name to suggested repair).\n"),
        F.lit("File: "), filename,
        F.lit("\nRows: "), rows.cast("string"),
        F.lit("\nColumns: "), cols.cast("string"),
        F.lit("\nQuality score: "), score.cast("string"), F.lit(" of 100"),
        F.lit("\nMissing values: "), raw("missing_values", "[]"),
        F.lit("\nOutliers: "), raw("outliers", "[]"),
        F.lit("\nDuplicates: "), raw("duplicates", "{}"),
        F.lit("\nInconsistencies: "), raw("inconsistencies", "[]"))
    return parsed.select("report_id", filename.alias("filename"),
                         rows.alias("total_rows"), cols.alias("total_columns"),
                         score.alias("quality_score"), brief.alias("brief"))


def unfence(text: Column) -> Column:
    """Trim, drop a leading ```json, a leading ``` and a trailing ```, trim."""
    t = strip_ws(text)
    t = F.regexp_replace(t, r"^```json", "")
    t = F.regexp_replace(t, r"^```", "")
    t = F.regexp_replace(t, r"```\z", "")
    return strip_ws(t)


def parse_replies(replies: DataFrame, column: str = "reply") -> DataFrame:
    """Explanation, recommendations and suggestions from raw model replies.

    A reply that is not a JSON object keeps its text as the explanation and
    gets the stock recommendations.
    """
    t = unfence(F.col(column))
    ok = is_json_object(t)
    parsed = F.from_json(t, REPLY_SCHEMA)
    stock = F.array(*[F.lit(r) for r in STOCK_RECOMMENDATIONS])
    empty_map = F.create_map().cast("map<string,string>")
    return replies.select(
        *[c for c in replies.columns if c != column],
        F.when(ok, F.coalesce(parsed["explanation"], F.lit(NO_EXPLANATION)))
         .otherwise(t).alias("explanation"),
        F.when(ok, F.coalesce(parsed["recommendations"], F.array().cast("array<string>")))
         .otherwise(stock).alias("recommendations"),
        F.when(ok, F.coalesce(parsed["cleaning_suggestions"], empty_map))
         .otherwise(empty_map).alias("cleaning_suggestions"),
        ok.alias("parsed"))


def ask_model(briefs: DataFrame, model, text: str = "brief",
              key: str = "report_id") -> DataFrame:
    """Send every brief to an advice model inside Spark tasks.

    ``model`` takes a pandas Series of brief texts and returns a Series of
    reply texts of the same length (for instance a client of the user's own
    inference service).  Briefs travel in Arrow batches, so many tasks call
    the model in parallel and no brief passes through the driver.  Returns
    ``key`` and ``reply``.
    """
    import pandas as pd

    def call(batches):
        for batch in batches:
            replies = pd.Series(model(batch[text].astype(str)), index=batch.index)
            yield pd.DataFrame({key: batch[key], "reply": replies.astype(str)})

    schema = f"{key} string, reply string"
    return briefs.select(key, text).mapInPandas(call, schema)
