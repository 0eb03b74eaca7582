-- Each non-null answer's words in text order.
WITH answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL)
SELECT id, corpus, regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1) AS words FROM answers
