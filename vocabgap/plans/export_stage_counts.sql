-- Rows at each export stage.
WITH c AS (SELECT human_answer, llm_answer,
                  trim(translate(human_answer, chr(10) || chr(9), '  '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS hc,
                  trim(translate(llm_answer, chr(10) || chr(9), '  '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS lc FROM qa_responses)
SELECT 'responses' AS stage, CAST(count(*) AS BIGINT) AS count FROM c
UNION ALL SELECT 'human_nonnull', count(human_answer) FROM c
UNION ALL SELECT 'llm_nonnull', count(llm_answer) FROM c
UNION ALL SELECT 'human_exported', count(*) FILTER (WHERE length(hc) > 0) FROM c
UNION ALL SELECT 'llm_exported', count(*) FILTER (WHERE length(lc) > 0) FROM c
