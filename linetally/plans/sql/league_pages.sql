-- The league file's distinct page ids.
WITH league AS (
  SELECT DISTINCT CAST(trim(line, ' ') AS BIGINT) AS page_id FROM league_lines WHERE trim(line, ' ') <> ''
)
SELECT page_id FROM league
