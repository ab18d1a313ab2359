-- Records with both a required mark and a visit time.
WITH parsed AS (
  SELECT line_id, batch_file, ingest_ts, line, string_split(coalesce(line, ''), ',') AS f FROM visit_lines
),
named AS (
  SELECT line_id, batch_file, ingest_ts, line, f,
         coalesce(f[1], '') AS last_name, coalesce(f[2], '') AS first_name, coalesce(f[3], '') AS middle_name,
         coalesce(f[7], '') AS required_mark, coalesce(f[12], '') AS visit_time, coalesce(f[14], '') AS cancel_mark,
         coalesce(f[20], '') AS visitee_last, coalesce(f[21], '') AS visitee_first
  FROM parsed
),
timed AS (
  SELECT *, CASE WHEN regexp_matches(s, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})') THEN
           make_timestamp(regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 3)::INT, 1, 1, 0, 0, 0)
           + to_months(regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 1)::INT - 1)
           + to_days(regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 2)::INT - 1)
         END AS base,
         regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 4) AS ca,
         regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})', 5) AS cb
  FROM (SELECT *, replace(visit_time, ' ', '') AS s FROM named)
),
times AS (
  SELECT *, base + to_hours(TRY_CAST(ca AS INT)) + to_minutes(TRY_CAST(cb AS INT)) AS visit_ts_hm,
            base + to_minutes(TRY_CAST(ca AS INT)) + to_hours(TRY_CAST(cb AS INT)) AS visit_ts_mh
  FROM timed
),
complete AS (SELECT * FROM times WHERE required_mark <> '' AND visit_time <> ''),
labelled AS (
  SELECT *,
    replace(last_name, ' ', '') || ' ' || replace(first_name, ' ', '') || ' ' || replace(middle_name, ' ', '') AS visitor,
    replace(visitee_last, ' ', '') || ' ' || replace(visitee_first, ' ', '') AS visitee,
    replace(cancel_mark, ' ', '') <> '' AS cancelled
  FROM complete
),
pairs AS (SELECT *, visitor || ' <------- ' || visitee AS pair FROM labelled)
SELECT line_id FROM complete
