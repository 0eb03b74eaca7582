-- Per record with both answers: distinct non-stopword words of each, shared words, Jaccard.
WITH stoplist AS (SELECT list(DISTINCT word) AS sl FROM stopword_entries WHERE list_name = 'bilingual'),
sets AS (
  SELECT id,
         list_distinct(list_filter(regexp_extract_all(lower(replace(human_answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1), lambda x: NOT list_contains(sl, x))) AS h,
         list_distinct(list_filter(regexp_extract_all(lower(replace(llm_answer, chr(304), 'i' || chr(775))), '([a-z]+)[^ ",()*\t\n\r]*', 1), lambda x: NOT list_contains(sl, x))) AS l
  FROM qa_responses, stoplist WHERE human_answer IS NOT NULL AND llm_answer IS NOT NULL),
c AS (SELECT id, CAST(len(h) AS BIGINT) AS human_distinct, CAST(len(l) AS BIGINT) AS llm_distinct,
             CAST(len(list_intersect(h, l)) AS BIGINT) AS shared FROM sets)
SELECT *, CASE WHEN human_distinct + llm_distinct - shared > 0 THEN shared / (human_distinct + llm_distinct - shared) END AS jaccard FROM c
