-- Visit lines occurring on two or more rows.
SELECT line, count(*)::BIGINT AS copies, min(line_id) AS first_line_id, min(ingest_ts) AS first_ingest,
       max(ingest_ts) AS last_ingest
FROM visit_lines WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2
