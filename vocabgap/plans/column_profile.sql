-- Nulls, empty, blank, over-long and NaN values per column of the responses table.
SELECT 'id' AS "column", CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS nulls, NULL::BIGINT AS empty, NULL::BIGINT AS blank, NULL::BIGINT AS too_long, NULL::BIGINT AS nan FROM qa_responses
UNION ALL SELECT 'question_id', count(*) FILTER (WHERE question_id IS NULL), count(*) FILTER (WHERE question_id = ''), count(*) FILTER (WHERE trim(question_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''), CAST(count(*) FILTER (WHERE length(question_id) > 50) AS BIGINT), NULL FROM qa_responses
UNION ALL SELECT 'question', count(*) FILTER (WHERE question IS NULL), count(*) FILTER (WHERE question = ''), count(*) FILTER (WHERE trim(question, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''), NULL, NULL FROM qa_responses
UNION ALL SELECT 'human_answer', count(*) FILTER (WHERE human_answer IS NULL), count(*) FILTER (WHERE human_answer = ''), count(*) FILTER (WHERE trim(human_answer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''), NULL, NULL FROM qa_responses
UNION ALL SELECT 'llm_answer', count(*) FILTER (WHERE llm_answer IS NULL), count(*) FILTER (WHERE llm_answer = ''), count(*) FILTER (WHERE trim(llm_answer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''), NULL, NULL FROM qa_responses
UNION ALL SELECT 'source', count(*) FILTER (WHERE source IS NULL), count(*) FILTER (WHERE source = ''), count(*) FILTER (WHERE trim(source, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''), CAST(count(*) FILTER (WHERE length(source) > 20) AS BIGINT), NULL FROM qa_responses
UNION ALL SELECT 'score', count(*) FILTER (WHERE score IS NULL), NULL, NULL, NULL, count(*) FILTER (WHERE isnan(score)) FROM qa_responses
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL), NULL, NULL, NULL, NULL FROM qa_responses
