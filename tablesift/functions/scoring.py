"""Quality score and grade.

The score starts at 100 and loses points for missing cells, outlier cells,
duplicate rows and inconsistency findings:

    score = 100 - 30*M/(N*C) - 20*O/(N*C) - 25*D/N - 5*I

clamped to [0, 100] and rounded half to even at one decimal.  A table without
cells scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesift.functions.numbers import round_even

# Points lost per unit share of missing cells, outlier cells and duplicate
# rows, and per inconsistency finding.
MISSING_WEIGHT = 30.0
OUTLIER_WEIGHT = 20.0
DUPLICATE_WEIGHT = 25.0
INCONSISTENCY_WEIGHT = 5.0

# Grade thresholds on the rounded score, highest first.
GRADES = (
    (90.0, "Excellent"),
    (70.0, "Good"),
    (50.0, "Fair"),
)
LOWEST_GRADE = "Poor"


def quality_score(
    rows: Column,
    columns: Column,
    missing: Column,
    outliers: Column,
    duplicates: Column,
    inconsistencies: Column,
) -> Column:
    """Score expression over the four issue totals of one table or group."""
    n = rows.cast("double")
    cells = n * columns.cast("double")
    raw = (
        F.lit(100.0)
        - F.try_divide(missing.cast("double"), cells) * MISSING_WEIGHT
        - F.try_divide(outliers.cast("double"), cells) * OUTLIER_WEIGHT
        - F.try_divide(duplicates.cast("double"), n) * DUPLICATE_WEIGHT
        - inconsistencies.cast("double") * INCONSISTENCY_WEIGHT
    )
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))
    return F.when(cells > 0, round_even(clamped, 1)).otherwise(F.lit(0.0))


def grade(score: Column) -> Column:
    """Excellent, Good, Fair or Poor for a rounded score."""
    expr = None
    for threshold, label in GRADES:
        expr = (F.when(score >= threshold, label) if expr is None
                else expr.when(score >= threshold, label))
    return expr.otherwise(LOWEST_GRADE)
