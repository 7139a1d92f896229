-- The fixed cleaning plan over intake_rows, step by step (DuckDB):
-- fill_median(amount), strip_whitespace(region_code), drop_missing(status),
-- remove_outliers(quantity), then remove_duplicates.
WITH m AS (SELECT quantile_cont(amount, 0.5) AS med FROM intake_rows
           WHERE amount IS NOT NULL AND NOT isnan(amount)),
s1 AS (SELECT * REPLACE (CASE WHEN amount IS NULL OR isnan(amount) THEN (SELECT med FROM m)
                              ELSE amount END AS amount) FROM intake_rows),
s2 AS (SELECT * REPLACE (trim(region_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
          || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160)
          || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
          || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
          || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS region_code) FROM s1),
s3 AS (SELECT * FROM s2 WHERE status IS NOT NULL),
q AS (SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
      FROM s3 WHERE quantity IS NOT NULL),
s4 AS (SELECT s3.* FROM s3, q WHERE quantity IS NOT NULL
       AND quantity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
s5 AS (SELECT *, row_number() OVER (PARTITION BY account_ref, amount, quantity, status, region_code,
                                                 contact, ordered_at, is_priority, code
                                    ORDER BY batch_id, line_no) AS rn FROM s4)
SELECT * EXCLUDE (rn) FROM s5 WHERE rn = 1
