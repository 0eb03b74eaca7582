-- The earliest month each non-stopword word appears in each corpus.
WITH stops AS (SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'),
answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
toks AS (SELECT id, source, "timestamp", corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL)
SELECT corpus, word, min(strftime(make_date(1970, 1, 1) + CAST(floor(CASE WHEN "timestamp" >= 100000000000 THEN floor("timestamp" / 1000) ELSE "timestamp" END / 86400) AS INTEGER), '%Y-%m')) AS first_month FROM kept WHERE "timestamp" IS NOT NULL GROUP BY corpus, word
