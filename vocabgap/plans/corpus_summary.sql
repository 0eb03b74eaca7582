-- Answers, tokens, kept words, vocabulary, words used once and mean answer length per corpus.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
labels AS (SELECT unnest(['human', 'llm']) AS corpus),
a AS (SELECT corpus, count(*) AS answers FROM answers GROUP BY corpus),
t AS (SELECT corpus, count(*) AS tokens FROM toks GROUP BY corpus),
wc AS (SELECT corpus, word, count(*) AS c FROM kept GROUP BY corpus, word),
k AS (SELECT corpus, sum(c) AS kept, count(*) AS distinct_words, count(*) FILTER (WHERE c = 1) AS hapax FROM wc GROUP BY corpus)
SELECT l.corpus, CAST(coalesce(answers, 0) AS BIGINT) AS answers, CAST(coalesce(tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(kept, 0) AS BIGINT) AS kept, CAST(coalesce(distinct_words, 0) AS BIGINT) AS distinct_words,
       CAST(coalesce(hapax, 0) AS BIGINT) AS hapax,
       CASE WHEN coalesce(answers, 0) > 0 THEN coalesce(tokens, 0) / answers END AS avg_tokens
FROM labels l LEFT JOIN a USING (corpus) LEFT JOIN t USING (corpus) LEFT JOIN k USING (corpus)
