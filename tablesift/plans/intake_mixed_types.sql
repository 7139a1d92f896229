-- Stored cell kinds of intake_rows.code when more than one occurs (DuckDB).
WITH k AS (SELECT code.kind AS kind, count(*) AS n, min((batch_id, line_no)) AS first
           FROM intake_rows WHERE code IS NOT NULL GROUP BY code.kind),
s AS (SELECT count(*) AS kinds, sum(n) AS cells, max(n) AS top,
             list(kind ORDER BY first) AS names FROM k)
SELECT 'mixed_type' AS kind, 'code' AS column_name, 8 AS ordinal, kinds::BIGINT AS issue_count,
       round_even((cells - top) * 100.0 / cells * 100, 0) / 100 AS percentage, names AS kinds
FROM s WHERE kinds > 1
