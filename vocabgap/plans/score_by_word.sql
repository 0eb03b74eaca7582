-- Per corpus and word: the mean score of the records whose answer has it, and that of the whole corpus.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, score, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, score, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, score, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
finite AS (SELECT * FROM answers WHERE isfinite(score)),
means AS (SELECT corpus, avg(score) AS corpus_mean FROM finite GROUP BY corpus),
used AS (SELECT DISTINCT id, corpus, score, word FROM toks WHERE isfinite(score) AND word NOT IN (SELECT stop FROM stops))
SELECT corpus, word, CAST(count(*) AS BIGINT) AS records, avg(score) AS mean_score, any_value(corpus_mean) AS corpus_mean FROM used JOIN means USING (corpus) GROUP BY corpus, word
