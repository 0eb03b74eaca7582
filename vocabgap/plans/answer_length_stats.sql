-- Answer length in words per source and corpus.
WITH answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
n AS (SELECT source, corpus, len(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS n FROM answers)
SELECT source, corpus, CAST(count(*) AS BIGINT) AS answers, avg(n) AS avg_words, CAST(min(n) AS BIGINT) AS min_words,
       CAST(max(n) AS BIGINT) AS max_words, CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS empty_answers
FROM n GROUP BY source, corpus
