"""tablesift: audit and clean large tables with Spark.

The package profiles every column of a table, finds missing values, outliers,
duplicate rows, mixed cell types and stray white space, rolls the findings into
a 0-100 quality score, and applies ordered cleaning plans.  Every operator is a
DataFrame transformation, so the same code runs on a laptop or a cluster.

Layout:

* ``functions``  - column expressions (white space, rounding, scoring).
* ``operators``  - table-level operators: detection, profiling, ordering,
  auditing, cleaning and advice.
* ``sources``    - readers and writers: intake tables, CSV uploads, workbook
  cells, report stores, cleaning requests.
* ``plans``      - ready-made jobs that read named tables from a data folder.
* ``streaming``  - Structured Streaming versions of the row-local and
  keyed jobs.
"""

from tablesift.operators.spec import AuditSpec

__all__ = ["AuditSpec"]
