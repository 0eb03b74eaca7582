-- Questions answered by both sides, by which side uses a word in them.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT question_id, 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT question_id, 'llm', llm_answer FROM qa_responses WHERE llm_answer IS NOT NULL),
paired AS (SELECT question_id FROM answers GROUP BY question_id HAVING count(DISTINCT corpus) = 2),
toks AS (SELECT question_id, corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers WHERE question_id IN (SELECT question_id FROM paired)),
used AS (SELECT question_id, word, bool_or(corpus = 'human') AS h, bool_or(corpus = 'llm') AS l FROM toks WHERE word NOT IN (SELECT stop FROM stops) GROUP BY ALL),
c AS (SELECT word, count(*) FILTER (WHERE h AND l) AS in_both, count(*) FILTER (WHERE NOT l) AS human_only, count(*) FILTER (WHERE NOT h) AS llm_only FROM used GROUP BY word)
SELECT word, in_both, human_only, llm_only, CASE WHEN human_only + llm_only > 0 THEN (human_only - llm_only) / sqrt(human_only + llm_only) END AS z FROM c
