-- Intake rows whose amount is present (DuckDB).
SELECT * FROM intake_rows WHERE amount IS NOT NULL AND NOT isnan(amount)
