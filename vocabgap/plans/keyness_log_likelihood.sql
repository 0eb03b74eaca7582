-- Signed log-likelihood keyness of each word (positive: relatively more frequent in human answers).
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
paired AS (SELECT word, CAST(count(*) FILTER (WHERE corpus = 'human') AS BIGINT) AS human_count, CAST(count(*) FILTER (WHERE corpus = 'llm') AS BIGINT) AS llm_count FROM kept GROUP BY word),
tot AS (SELECT sum(human_count)::DOUBLE AS htot, sum(llm_count)::DOUBLE AS ltot FROM paired),
e AS (SELECT word, human_count, llm_count, human_count::DOUBLE AS h, llm_count::DOUBLE AS l, htot, ltot,
             htot * (human_count + llm_count) / (htot + ltot) AS e1, ltot * (human_count + llm_count) / (htot + ltot) AS e2 FROM paired, tot),
g AS (SELECT *, 2 * ((CASE WHEN h > 0 THEN h * ln(h / e1) ELSE 0 END) + (CASE WHEN l > 0 THEN l * ln(l / e2) ELSE 0 END)) AS g2 FROM e)
SELECT word, human_count, llm_count, CASE WHEN h * ltot > l * htot THEN g2 WHEN h * ltot < l * htot THEN -g2 ELSE 0.0 END AS keyness FROM g
