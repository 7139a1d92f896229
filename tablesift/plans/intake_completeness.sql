-- Valid and missing cells over all data cells of intake_rows (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
m AS (SELECT count(*) * 9 AS total,
             count(*) FILTER (WHERE account_ref IS NULL) + count(*) FILTER (WHERE amount IS NULL OR isnan(amount))
             + count(*) FILTER (WHERE quantity IS NULL) + count(*) FILTER (WHERE status IS NULL)
             + count(*) FILTER (WHERE region_code IS NULL) + count(*) FILTER (WHERE contact IS NULL)
             + count(*) FILTER (WHERE ordered_at IS NULL) + count(*) FILTER (WHERE is_priority IS NULL)
             + count(*) FILTER (WHERE code IS NULL) AS missing FROM t)
SELECT total::BIGINT AS total_cells, (total - missing)::BIGINT AS valid_cells, missing::BIGINT AS missing_cells,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even((total - missing) * 100.0 / total * 10, 0) / 10 END AS valid_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even(missing * 100.0 / total * 10, 0) / 10 END AS missing_pct
FROM m
