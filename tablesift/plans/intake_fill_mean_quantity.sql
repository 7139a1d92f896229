-- Intake rows with missing quantity filled by the mean quantity (DuckDB).
SELECT * REPLACE (coalesce(quantity::DOUBLE, (SELECT avg(quantity) FROM intake_rows)) AS quantity)
FROM intake_rows
