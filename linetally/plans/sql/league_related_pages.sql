-- The ten pages most often linked by the same sources, for each league page.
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
sources AS (SELECT dst, list(DISTINCT src) AS s FROM edges GROUP BY dst),
shared AS (
  SELECT p.dst AS page_id, q.dst AS related_id, len(list_intersect(p.s, q.s)) AS shared, len(p.s) + len(q.s) AS total
  FROM sources p, sources q
  WHERE p.dst IN (SELECT page_id FROM league) AND p.dst <> q.dst AND list_has_any(p.s, q.s)
)
SELECT page_id, related_id, shared::BIGINT AS shared, shared / (total - shared) AS similarity FROM shared
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY shared / (total - shared) DESC, related_id DESC) <= 10
