-- The 50 words that differ most between user and assistant turns (eleven-word fallback stopwords).
WITH stops AS (SELECT unnest(['a','an','and','for','in','is','it','of','that','the','to']) AS stop),
answers AS (SELECT CASE role WHEN 'user' THEN 'human' ELSE 'llm' END AS corpus, text AS answer
            FROM conversations WHERE role IN ('user', 'assistant') AND text IS NOT NULL),
toks AS (SELECT corpus, unnest(regexp_extract_all(lower(replace(answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1)) AS word FROM answers),
kept AS (SELECT t.* FROM toks t LEFT JOIN stops s ON t.word = s.stop WHERE s.stop IS NULL),
paired AS (SELECT word, CAST(count(*) FILTER (WHERE corpus = 'human') AS BIGINT) AS human_count,
                  CAST(count(*) FILTER (WHERE corpus = 'llm') AS BIGINT) AS llm_count FROM kept GROUP BY word)
SELECT word, human_count, llm_count, CAST(abs(human_count - llm_count) AS BIGINT) AS diff FROM paired
ORDER BY diff DESC, word ASC LIMIT 50
