-- Padded text values per text column of intake_rows (DuckDB).
WITH t AS (SELECT *, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w FROM intake_rows),
p AS (
  SELECT 'status' AS c, 3 AS o, count(*) FILTER (WHERE trim(status, w) <> status) AS k,
         count(status) AS n FROM t
  UNION ALL SELECT 'region_code', 4, count(*) FILTER (WHERE trim(region_code, w) <> region_code),
         count(region_code) FROM t
  UNION ALL SELECT 'contact', 5, count(*) FILTER (WHERE trim(contact, w) <> contact), count(contact) FROM t
  UNION ALL SELECT 'code', 8, count(*) FILTER (WHERE code.kind = 'str' AND trim(code.text, w) <> code.text),
         count(code) FROM t)
SELECT 'whitespace' AS kind, c AS column_name, o::INTEGER AS ordinal, k::BIGINT AS issue_count,
       round_even(k * 100.0 / n * 100, 0) / 100 AS percentage
FROM p WHERE k > 0
