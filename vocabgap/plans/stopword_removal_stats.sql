-- Per corpus: words before stopword removal, kept, removed, and distinct stopwords seen.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
flagged AS (SELECT t.corpus, t.word, s.stop IS NOT NULL AS is_stop FROM toks t LEFT JOIN stops s ON t.word = s.stop),
agg AS (SELECT corpus, count(*) AS tokens, count(*) FILTER (WHERE NOT is_stop) AS kept,
               count(DISTINCT word) FILTER (WHERE is_stop) AS distinct_removed FROM flagged GROUP BY corpus),
labels AS (SELECT unnest(['human', 'llm']) AS corpus)
SELECT l.corpus, CAST(coalesce(tokens, 0) AS BIGINT) AS tokens, CAST(coalesce(kept, 0) AS BIGINT) AS kept,
       CAST(coalesce(tokens, 0) - coalesce(kept, 0) AS BIGINT) AS removed,
       CAST(coalesce(distinct_removed, 0) AS BIGINT) AS distinct_removed
FROM labels l LEFT JOIN agg a ON l.corpus = a.corpus
