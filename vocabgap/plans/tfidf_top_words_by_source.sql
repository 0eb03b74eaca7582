-- Per source, the 20 words with the highest tf * ln(N / df) above zero.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
n AS (SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT source FROM qa_responses)),
tf AS (SELECT source, word, count(*) AS tf FROM kept GROUP BY source, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
s AS (SELECT source, word, tf * ln(n / df) AS score FROM tf JOIN df USING (word), n),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS INTEGER) AS rank FROM s WHERE score > 0)
SELECT source, rank, word, score FROM r WHERE rank <= 20
