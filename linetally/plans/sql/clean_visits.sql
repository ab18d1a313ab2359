-- Distinct readable visit lines, quoted commas honoured, as typed columns.
WITH split AS (
  SELECT line_id, line, list_transform(regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"|[^",]*)'), lambda x: x[2:]) AS raw
  FROM visit_lines
  WHERE regexp_full_match(line, '(?:[^",]*|"(?:[^"]|"")*")(?:,(?:[^",]*|"(?:[^"]|"")*"))*')
    AND NOT starts_with(line, 'SURNAME,GIVEN,')
),
fields AS (
  SELECT line_id, line,
         list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM split
),
accepted AS (
  SELECT min(line_id) AS line_id, any_value(f) AS f FROM fields
  WHERE len(f) >= 21 AND f[7] <> '' AND f[12] <> '' GROUP BY line
),
stamps AS (SELECT *, replace(f[7], ' ', '') AS a, replace(f[12], ' ', '') AS v FROM accepted),
clean AS (
  SELECT line_id,
         replace(f[1], ' ', '') || ' ' || replace(f[2], ' ', '') || ' ' || replace(f[3], ' ', '') AS visitor,
         replace(f[20], ' ', '') || ' ' || replace(f[21], ' ', '') AS visitee,
         CASE WHEN regexp_matches(a, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})') THEN
           make_timestamp(regexp_extract(a, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 3)::INT, 1, 1, 0, 0, 0)
           + to_months(regexp_extract(a, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 1)::INT - 1)
           + to_days(regexp_extract(a, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 2)::INT - 1)
           + to_hours(regexp_extract(a, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 4)::INT)
           + to_minutes(regexp_extract(a, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 5)::INT) END AS arrival_ts,
         CASE WHEN regexp_matches(v, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})') THEN
           make_timestamp(regexp_extract(v, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 3)::INT, 1, 1, 0, 0, 0)
           + to_months(regexp_extract(v, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 1)::INT - 1)
           + to_days(regexp_extract(v, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 2)::INT - 1)
           + to_hours(regexp_extract(v, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 4)::INT)
           + to_minutes(regexp_extract(v, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 5)::INT) END AS visit_ts,
         replace(f[14], ' ', '') <> '' AS cancelled, f[19] AS site
  FROM stamps
)
SELECT line_id, visitor, visitee, arrival_ts, visit_ts, cancelled, site FROM clean
