-- The distinct characters of each delimiter file with their code points.
SELECT DISTINCT file_id, ch, unicode(ch)::INTEGER AS code_point
FROM (SELECT file_id, unnest(string_split(content, '')) AS ch FROM delimiter_files)
WHERE ch <> ''
