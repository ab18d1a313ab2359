-- Linked pages that head no line, with their in-degree.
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
)
SELECT dst AS page_id, count(*)::BIGINT AS in_degree FROM edges
WHERE dst NOT IN (SELECT src FROM valid) GROUP BY dst
