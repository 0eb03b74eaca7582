-- Stored human counts of run 1 compared with fresh LLM counts.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
parsed AS (SELECT run_id, line_no, split_part(split_part(line, chr(13), 1), chr(9), 1) AS word,
  CASE WHEN len(string_split(split_part(line, chr(13), 1), chr(9))) >= 2
       THEN TRY_CAST(string_split(split_part(line, chr(13), 1), chr(9))[2] AS BIGINT) END AS count FROM saved_word_counts),
h AS (SELECT word, count FROM parsed WHERE run_id = 1),
l AS (SELECT word, count(*) AS count FROM kept WHERE corpus = 'llm' GROUP BY word),
j AS (SELECT coalesce(h.word, l.word) AS word, CAST(coalesce(h.count, 0) AS BIGINT) AS human_count,
             CAST(coalesce(l.count, 0) AS BIGINT) AS llm_count FROM h FULL OUTER JOIN l ON h.word = l.word)
SELECT word, human_count, llm_count, CAST(abs(human_count - llm_count) AS BIGINT) AS diff FROM j
