-- Groups of records loaded more than once: first id, copies, and all ids ascending.
SELECT min(id) AS first_id, CAST(count(*) AS BIGINT) AS copies, list_sort(list(id)) AS ids
FROM qa_responses GROUP BY question_id, question, human_answer, llm_answer, source, score, "timestamp" HAVING count(*) >= 2
