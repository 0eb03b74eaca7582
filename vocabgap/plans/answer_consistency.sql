-- Mean cosine of word counts over all pairs of answers to a question, pair by pair.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
rows AS (SELECT min(id) AS id, question_id, human_answer, llm_answer FROM qa_responses GROUP BY question_id, question, human_answer, llm_answer, source, score, "timestamp"),
answers AS (SELECT id, question_id, 'human' AS corpus, human_answer AS answer FROM rows WHERE human_answer IS NOT NULL UNION ALL SELECT id, question_id, 'llm', llm_answer FROM rows WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, question_id, corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
c AS (SELECT id, question_id, corpus, word, count(*) AS n FROM toks WHERE word NOT IN (SELECT stop FROM stops) GROUP BY ALL),
lengths AS (SELECT id, question_id, corpus, sqrt(sum(n * n)) AS length FROM c GROUP BY ALL),
dots AS (SELECT a.id AS a, b.id AS b, corpus, sum(a.n * b.n) AS dot FROM c a JOIN c b USING (question_id, corpus, word) WHERE a.id < b.id GROUP BY ALL),
pairs AS (SELECT x.question_id, x.corpus, coalesce(dot, 0) / (x.length * y.length) AS cosine FROM lengths x JOIN lengths y ON x.question_id = y.question_id AND x.corpus = y.corpus AND x.id < y.id LEFT JOIN dots ON dots.a = x.id AND dots.b = y.id AND dots.corpus = x.corpus),
sizes AS (SELECT question_id, corpus, count(*) AS answers FROM lengths GROUP BY ALL)
SELECT question_id, corpus, answers, round(avg(cosine), 9) AS mean_similarity FROM pairs JOIN sizes USING (question_id, corpus) GROUP BY ALL
