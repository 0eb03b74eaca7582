-- Jensen-Shannon divergence between the word shares of both corpora, per month.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, score, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, score, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, score, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT CAST(floor(CASE WHEN "timestamp" >= 100000000000 THEN floor("timestamp" / 1000) ELSE "timestamp" END / 86400) AS BIGINT) AS day, corpus, word FROM toks WHERE "timestamp" IS NOT NULL AND word NOT IN (SELECT stop FROM stops)),
m AS (SELECT strftime(make_date(1970, 1, 1) + CAST(day AS INTEGER), '%Y-%m') AS month, corpus, word FROM kept WHERE day BETWEEN -719162 AND 2932896),
c AS (SELECT month, word, count(*) FILTER (WHERE corpus = 'human') AS h, count(*) FILTER (WHERE corpus = 'llm') AS l FROM m GROUP BY ALL),
t AS (SELECT month, sum(h) AS human_words, sum(l) AS llm_words FROM c GROUP BY month HAVING sum(h) > 0 AND sum(l) > 0),
s AS (SELECT month, human_words, llm_words, h / human_words AS p, l / llm_words AS q FROM c JOIN t USING (month))
SELECT month, CAST(human_words AS BIGINT) AS human_words, CAST(llm_words AS BIGINT) AS llm_words, sum((CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END) + (CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END)) / 2 AS distance FROM s GROUP BY ALL
