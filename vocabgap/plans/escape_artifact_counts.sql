-- Per corpus: answers holding a literal backslash-n, such pairs, and occurrences of the word n.
WITH answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
labels AS (SELECT unnest(['human', 'llm']) AS corpus),
a AS (SELECT corpus, count(*) FILTER (WHERE contains(answer, '\n')) AS answers_with_escape,
             sum((length(answer) - length(replace(answer, '\n', ''))) // 2) AS escapes,
             sum(len(list_filter(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1), lambda x: x = 'n'))) AS n_words FROM answers GROUP BY corpus)
SELECT l.corpus, CAST(coalesce(answers_with_escape, 0) AS BIGINT) AS answers_with_escape,
       CAST(coalesce(escapes, 0) AS BIGINT) AS escapes, CAST(coalesce(n_words, 0) AS BIGINT) AS n_words
FROM labels l LEFT JOIN a USING (corpus)
