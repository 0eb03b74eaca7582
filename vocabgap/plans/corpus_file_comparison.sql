-- Word-by-word comparison of the exported human and LLM text lines.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
toks AS (SELECT corpus, unnest(regexp_extract_all(lower(replace(split_part(line, chr(9), 1), chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM corpus_lines),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
paired AS (SELECT word, CAST(count(*) FILTER (WHERE corpus = 'human') AS BIGINT) AS human_count, CAST(count(*) FILTER (WHERE corpus = 'llm') AS BIGINT) AS llm_count FROM kept GROUP BY word)
SELECT word, human_count, llm_count, CAST(abs(human_count - llm_count) AS BIGINT) AS diff FROM paired
