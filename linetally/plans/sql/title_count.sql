-- Occurrences of every non-stop word of the title lines.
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
)
SELECT word, count(*)::BIGINT AS count FROM kept GROUP BY word
