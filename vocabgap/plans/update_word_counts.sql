-- Stored LLM counts of run 2 plus the LLM answers' new occurrences.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
parsed AS (SELECT run_id, line_no, split_part(split_part(line, chr(13), 1), chr(9), 1) AS word,
  CASE WHEN len(string_split(split_part(line, chr(13), 1), chr(9))) >= 2
       THEN TRY_CAST(string_split(split_part(line, chr(13), 1), chr(9))[2] AS BIGINT) END AS count FROM saved_word_counts),
old AS (SELECT word, sum(count) AS c FROM parsed WHERE run_id = 2 AND count IS NOT NULL GROUP BY word),
new AS (SELECT word, count(*) AS c FROM kept WHERE corpus = 'llm' GROUP BY word)
SELECT coalesce(old.word, new.word) AS word, CAST(coalesce(old.c, 0) + coalesce(new.c, 0) AS BIGINT) AS count
FROM old FULL OUTER JOIN new ON old.word = new.word
