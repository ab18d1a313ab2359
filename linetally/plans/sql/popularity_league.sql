-- League rank as a theta self-join: linked league pages with strictly fewer links.
WITH classified AS (
  SELECT line_id, line, list_filter(regexp_split_to_array(coalesce(line, ''), '[: ]+'), lambda x: x <> '') AS t
  FROM link_lines
),
valid AS (
  SELECT line_id, t[1]::BIGINT AS src, list_transform(t[2:], lambda x: x::BIGINT) AS dsts
  FROM classified
  WHERE len(t) > 0
    AND len(list_filter(t, lambda x: NOT (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) = 0
),
edges AS (
  SELECT line_id, unnest(range(len(dsts)))::INTEGER AS pos, src, unnest(dsts) AS dst FROM valid
),
league AS (
  SELECT DISTINCT CAST(trim(line, ' ') AS BIGINT) AS page_id FROM league_lines WHERE trim(line, ' ') <> ''
),
deg AS (SELECT dst AS page_id, count(*) AS d FROM edges WHERE dst IN (SELECT page_id FROM league) GROUP BY dst)
SELECT a.page_id, count(b.page_id)::BIGINT AS rank
FROM deg a LEFT JOIN deg b ON b.d < a.d
GROUP BY a.page_id
