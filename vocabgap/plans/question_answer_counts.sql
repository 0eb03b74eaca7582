-- Per question_id: records, non-null answers of each kind, distinct question texts.
SELECT question_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(human_answer) AS BIGINT) AS human_answers,
       CAST(count(llm_answer) AS BIGINT) AS llm_answers, CAST(count(DISTINCT question) AS BIGINT) AS question_texts
FROM qa_responses GROUP BY question_id
