-- Every page seen as a source or target, with whether it is a source and whether it is linked.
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
pages AS (SELECT src AS page_id FROM valid UNION SELECT dst FROM edges)
SELECT p.page_id,
       p.page_id IN (SELECT src FROM valid) AS is_source,
       p.page_id IN (SELECT dst FROM edges) AS has_inbound
FROM pages p
