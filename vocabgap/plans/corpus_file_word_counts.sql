-- Per corpus, occurrences of each non-stopword word in the exported text lines.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
toks AS (SELECT corpus, unnest(regexp_extract_all(lower(replace(split_part(line, chr(9), 1), chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM corpus_lines),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL)
SELECT corpus, word, CAST(count(*) AS BIGINT) AS count FROM kept GROUP BY corpus, word
