-- Pieces holding letters outside a-z, the fragment word the tokenizer keeps, and their count.
WITH answers AS (SELECT id, source, "timestamp", 'human' AS corpus, human_answer AS answer FROM qa_responses WHERE human_answer IS NOT NULL UNION ALL SELECT id, source, "timestamp", 'llm' AS corpus, llm_answer AS answer FROM qa_responses WHERE llm_answer IS NOT NULL),
p AS (SELECT corpus, unnest(string_split_regex(lower(replace(answer, chr(304), 'i' || chr(775))), '[ ",()*\t\n\r]')) AS piece FROM answers)
SELECT corpus, piece, nullif(regexp_extract(piece, '[a-z]+'), '') AS word, CAST(count(*) AS BIGINT) AS count
FROM p WHERE piece <> '' AND regexp_matches(regexp_replace(piece, '[a-z]+', '', 'g'), '\p{L}')
GROUP BY corpus, piece
