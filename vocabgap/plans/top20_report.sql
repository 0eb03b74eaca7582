-- First 20 rows of the human list, the LLM list and the differences, ranked.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
paired AS (SELECT word, CAST(count(*) FILTER (WHERE corpus = 'human') AS BIGINT) AS human_count, CAST(count(*) FILTER (WHERE corpus = 'llm') AS BIGINT) AS llm_count FROM kept GROUP BY word),
h AS (SELECT 'human' AS section, word, human_count AS value FROM paired WHERE human_count > 0),
l AS (SELECT 'llm' AS section, word, llm_count AS value FROM paired WHERE llm_count > 0),
d AS (SELECT 'differences' AS section, word, CAST(abs(human_count - llm_count) AS BIGINT) AS value FROM paired),
r AS (SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY value DESC, word ASC) AS INTEGER) AS rank, word, value
      FROM (SELECT * FROM h UNION ALL SELECT * FROM l UNION ALL SELECT * FROM d))
SELECT section, rank, word, value FROM r WHERE rank <= 20
