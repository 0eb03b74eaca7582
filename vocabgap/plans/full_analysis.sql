-- The six analysis outputs, tagged by output name.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
paired AS (SELECT word, CAST(count(*) FILTER (WHERE corpus = 'human') AS BIGINT) AS human_count, CAST(count(*) FILTER (WHERE corpus = 'llm') AS BIGINT) AS llm_count FROM kept GROUP BY word),
cmp AS (SELECT word, human_count, llm_count, CAST(abs(human_count - llm_count) AS BIGINT) AS diff FROM paired),
hw AS (SELECT word, human_count AS count FROM paired WHERE human_count > 0),
lw AS (SELECT word, llm_count AS count FROM paired WHERE llm_count > 0)
SELECT 'human_wordcount' AS output, word, count, NULL::BIGINT AS human_count, NULL::BIGINT AS llm_count, NULL::BIGINT AS diff FROM hw
UNION ALL SELECT 'llm_wordcount', word, count, NULL, NULL, NULL FROM lw
UNION ALL (SELECT 'human_top100', word, count, NULL, NULL, NULL FROM hw ORDER BY count DESC, word LIMIT 100)
UNION ALL (SELECT 'llm_top100', word, count, NULL, NULL, NULL FROM lw ORDER BY count DESC, word LIMIT 100)
UNION ALL SELECT 'comparison', word, NULL, human_count, llm_count, diff FROM cmp
UNION ALL (SELECT 'top_differences', word, NULL, human_count, llm_count, diff FROM cmp ORDER BY diff DESC, word LIMIT 50)
