-- One row per group of identical records, the one with the smallest id.
SELECT min(id) AS id, question_id, question, human_answer, llm_answer, source, score, "timestamp" FROM qa_responses GROUP BY question_id, question, human_answer, llm_answer, source, score, "timestamp"
