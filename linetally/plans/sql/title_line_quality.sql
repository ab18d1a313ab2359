-- Per title file: null, wordless, stop-word-only and repeated lines.
WITH delim AS (
  SELECT '[' || regexp_escape(content) || chr(13) || chr(10) || ']+' AS pat FROM delimiter_files WHERE file_id = 1
),
toks AS (
  SELECT l.line_id, l.src_file, l.text,
         list_filter(regexp_split_to_array(coalesce(l.text, ''), d.pat), lambda x: x <> '') AS t
  FROM title_lines l CROSS JOIN delim d
),
words AS (
  -- Java-style lower-casing: dotted capital I keeps its dot, a word-final capital sigma becomes final sigma.
  SELECT line_id, src_file, unnest(range(len(t))) AS pos, lower(regexp_replace(replace(unnest(t), 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS word FROM toks
),
kept AS (
  SELECT * FROM words w
  WHERE NOT EXISTS (
    SELECT 1 FROM stop_word_lines s
    WHERE s.word = regexp_replace(w.word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  )
),
per_line AS (
  SELECT t.line_id, t.src_file, t.text, len(t.t) AS n_tokens,
         (SELECT count(*) FROM kept k WHERE k.line_id = t.line_id) AS n_kept
  FROM toks t
),
firsts AS (SELECT text, min(line_id) AS first_id FROM title_lines WHERE text IS NOT NULL GROUP BY text)
SELECT p.src_file,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE p.text IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE p.n_tokens = 0)::BIGINT AS wordless_lines,
       count(*) FILTER (WHERE p.n_tokens > 0 AND p.n_kept = 0)::BIGINT AS stop_only_lines,
       count(*) FILTER (WHERE p.text IS NOT NULL AND p.line_id > f.first_id)::BIGINT AS repeat_lines
FROM per_line p LEFT JOIN firsts f ON p.text = f.text
GROUP BY p.src_file
