-- One-row validation summary of the adjacency input.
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
SELECT
  (SELECT count(*) FROM link_lines)::BIGINT AS lines,
  (SELECT count(*) FROM classified WHERE len(t) = 0)::BIGINT AS blank_lines,
  ((SELECT count(*) FROM classified WHERE len(t) > 0) - (SELECT count(*) FROM valid))::BIGINT AS malformed_lines,
  (SELECT count(*) FROM valid)::BIGINT AS valid_lines,
  (SELECT count(DISTINCT src) FROM valid)::BIGINT AS sources,
  (SELECT count(*) FROM (SELECT src FROM valid UNION SELECT dst FROM edges))::BIGINT AS pages,
  (SELECT count(*) FROM edges)::BIGINT AS edges,
  (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_links,
  ((SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)))::BIGINT AS repeat_edges,
  (SELECT count(*) FROM (SELECT src FROM valid EXCEPT SELECT dst FROM edges))::BIGINT AS orphans
