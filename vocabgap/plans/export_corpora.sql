-- Cleaned answers of both corpora as exported, one row per kept answer.
WITH a AS (SELECT 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL
           UNION ALL SELECT 'llm', llm_answer FROM qa_responses WHERE llm_answer IS NOT NULL),
c AS (SELECT corpus, trim(translate(answer, chr(10) || chr(9), '  '), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS answer FROM a)
SELECT corpus, answer FROM c WHERE length(answer) > 0
