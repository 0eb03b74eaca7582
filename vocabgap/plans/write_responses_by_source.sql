-- The stored table read back equals the responses table.
SELECT id, question_id, question, human_answer, llm_answer, source, score, "timestamp" FROM qa_responses
