-- Scores recomputed from each stored report's own findings (DuckDB).
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id
                                 ORDER BY created_at DESC, report DESC, source_name DESC) AS rn
    FROM audit_reports) WHERE rn = 1),
p AS (SELECT report_id, report::JSON AS j FROM latest
      WHERE json_valid(report) AND ltrim(report) LIKE '{%'),
f AS (SELECT report_id,
             coalesce((j ->> 'total_rows')::BIGINT, 0) AS n,
             coalesce((j ->> 'total_columns')::BIGINT, 0) AS c,
             coalesce(list_sum(CAST(json_extract(j, '$.missing_values[*].count') AS BIGINT[])), 0) AS m,
             coalesce(list_sum(CAST(json_extract(j, '$.outliers[*].count') AS BIGINT[])), 0) AS o,
             coalesce((j -> 'duplicates' ->> 'total_duplicates')::BIGINT, 0) AS d,
             coalesce(json_array_length(j -> 'inconsistencies'), 0) AS i,
             (j ->> 'quality_score')::DOUBLE AS stored
      FROM p),
s AS (SELECT *, CASE WHEN n * c = 0 THEN 0.0 ELSE
        round_even(greatest(0.0, least(100.0, 100.0 - m / (n * c) * 30.0 - o / (n * c) * 20.0
                                               - d / n * 25.0 - i * 5.0)) * 10, 0) / 10 END AS score FROM f)
SELECT report_id, stored, score AS recomputed, coalesce(stored = score, false) AS agrees,
       CASE WHEN score >= 90 THEN 'Excellent' WHEN score >= 70 THEN 'Good'
            WHEN score >= 50 THEN 'Fair' ELSE 'Poor' END AS grade
FROM s
