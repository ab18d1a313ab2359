-- The distinct stop-word entries exactly as written.
SELECT DISTINCT word FROM stop_word_lines WHERE word IS NOT NULL
