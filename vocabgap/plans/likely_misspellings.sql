-- Words one edit away from a word that occurs at least 100 times as often.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, score, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, score, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, score, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
counts AS (SELECT word, count(*) FILTER (WHERE corpus = 'human') AS human_count, count(*) FILTER (WHERE corpus = 'llm') AS llm_count, count(*) AS n FROM toks GROUP BY word),
pairs AS (SELECT w.word, w.human_count, w.llm_count, v.word AS likely_word, v.n AS likely_count FROM counts w JOIN counts v ON v.n >= 100 * w.n AND abs(length(v.word) - length(w.word)) <= 1 AND damerau_levenshtein(w.word, v.word) = 1 WHERE length(w.word) >= 4 AND w.word NOT IN (SELECT stop FROM stops)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY likely_count DESC, likely_word) AS r FROM pairs)
SELECT word, CAST(human_count AS BIGINT) AS human_count, CAST(llm_count AS BIGINT) AS llm_count, likely_word, CAST(likely_count AS BIGINT) AS likely_count FROM ranked WHERE r = 1
