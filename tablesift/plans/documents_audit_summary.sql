-- Headline audit of the documents table over all of its columns (DuckDB).
WITH t AS (SELECT * FROM documents),
n AS (SELECT count(*) AS n FROM t),
miss AS (SELECT count(*) FILTER (WHERE doc_id IS NULL) + count(*) FILTER (WHERE text IS NULL) + count(*) FILTER (WHERE lang IS NULL) + count(*) FILTER (WHERE source IS NULL) + count(*) FILTER (WHERE n_chars IS NULL) AS m,
                CASE WHEN count(*) FILTER (WHERE doc_id IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE text IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE lang IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE source IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE n_chars IS NULL) > 0 THEN 1 ELSE 0 END AS mc FROM t),
vals AS (SELECT 'doc_id' AS c, doc_id::DOUBLE AS v FROM t WHERE doc_id IS NOT NULL
         UNION ALL SELECT 'n_chars' AS c, n_chars::DOUBLE AS v FROM t WHERE n_chars IS NOT NULL),
q AS (SELECT c, count(*) AS k, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY c),
o AS (SELECT coalesce(sum(CASE WHEN q.k > 3 AND (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
                          THEN 1 ELSE 0 END), 0) AS o FROM vals JOIN q USING (c)),
d AS (SELECT (SELECT n FROM n) - count(*) AS d FROM (SELECT DISTINCT doc_id, text, lang, source, n_chars FROM t)),
ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
pads AS (SELECT coalesce(max(CASE WHEN trim(text, w) <> text THEN 1 ELSE 0 END), 0) + coalesce(max(CASE WHEN trim(lang, w) <> lang THEN 1 ELSE 0 END), 0) + coalesce(max(CASE WHEN trim(source, w) <> source THEN 1 ELSE 0 END), 0) AS p FROM t, ws),
tot AS (SELECT (SELECT n FROM n) AS n, 5 AS c, (SELECT m FROM miss) AS m, (SELECT o FROM o) AS o,
               (SELECT d FROM d) AS d, (SELECT p FROM pads) AS i, (SELECT mc FROM miss) AS mc),
s AS (SELECT *, CASE WHEN n * c = 0 THEN 0.0 ELSE
        round_even(greatest(0.0, least(100.0, 100.0 - m / (n * c) * 30.0 - o / (n * c) * 20.0
                                               - d / n * 25.0 - i * 5.0)) * 10, 0) / 10 END AS score FROM tot)
SELECT n::BIGINT AS total_rows, c::INTEGER AS total_columns, m::BIGINT AS missing_cells,
       o::BIGINT AS outlier_cells, d::BIGINT AS duplicate_rows, i::INTEGER AS inconsistencies,
       (m + o + d + i)::BIGINT AS total_issues, (c - mc)::INTEGER AS clean_columns, score AS quality_score,
       CASE WHEN score >= 90 THEN 'Excellent' WHEN score >= 70 THEN 'Good'
            WHEN score >= 50 THEN 'Fair' ELSE 'Poor' END AS grade
FROM s
