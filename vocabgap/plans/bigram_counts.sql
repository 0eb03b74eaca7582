-- Occurrences of each pair of consecutive non-stopword words, per corpus.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
pos AS (SELECT id, corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word, generate_subscripts(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1), 1) AS p FROM answers),
kept AS (SELECT t.id, t.corpus, t.word, row_number() OVER (PARTITION BY t.id, t.corpus ORDER BY t.p) AS k
         FROM pos t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
pairs AS (SELECT a.corpus, a.word AS first, b.word AS second FROM kept a JOIN kept b ON a.id = b.id AND a.corpus = b.corpus AND b.k = a.k + 1)
SELECT corpus, first, second, CAST(count(*) AS BIGINT) AS count FROM pairs GROUP BY ALL
