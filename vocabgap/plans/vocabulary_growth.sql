-- Expected distinct words among equally many words drawn from each corpus without replacement.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT 'llm', llm_answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
f AS (SELECT corpus, word, count(*) AS f FROM toks WHERE word NOT IN (SELECT stop FROM stops) GROUP BY ALL),
sizes AS (SELECT corpus, sum(f) AS n FROM f GROUP BY corpus),
steps AS (SELECT corpus, n, CAST(step AS INTEGER) AS step, CAST((SELECT min(n) FROM sizes) * step // 10 AS BIGINT) AS words FROM sizes, range(1, 11) AS r(step))
SELECT corpus, step, words, sum(CASE WHEN f > n - words THEN 1 ELSE 1 - exp(lgamma(n - f + 1) + lgamma(n - words + 1) - lgamma(n - f - words + 1) - lgamma(n + 1)) END) AS vocabulary
FROM steps JOIN f USING (corpus) GROUP BY ALL
