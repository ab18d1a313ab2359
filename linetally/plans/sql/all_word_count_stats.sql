-- Integer statistics over the counts of every distinct word, computed in two passes.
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
top AS (SELECT word, count(*)::BIGINT AS c FROM kept GROUP BY word),
agg AS (SELECT count(*) AS n, sum(c) AS s, min(c) AS lo, max(c) AS hi FROM top),
m AS (SELECT n, s, lo, hi, s // n AS mean FROM agg WHERE n > 0),
v AS (SELECT sum((t.c - m.mean)::HUGEINT * (t.c - m.mean)) // any_value(m.n) AS var FROM top t CROSS JOIN m)
SELECT 'Mean' AS stat, mean::DECIMAL(38,0) AS value FROM m
UNION ALL SELECT 'Sum', s::DECIMAL(38,0) FROM m
UNION ALL SELECT 'Min', lo::DECIMAL(38,0) FROM m
UNION ALL SELECT 'Max', hi::DECIMAL(38,0) FROM m
UNION ALL SELECT 'Var', var::DECIMAL(38,0) FROM v WHERE var IS NOT NULL
