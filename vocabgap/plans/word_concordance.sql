-- Every answer that has the word n among its words, with its occurrences.
WITH answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
o AS (SELECT id, corpus, CAST(len(list_filter(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1), lambda x: x = 'n')) AS BIGINT) AS occurrences, answer FROM answers)
SELECT * FROM o WHERE occurrences > 0
