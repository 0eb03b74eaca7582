-- The responses table after appending the accepted records of every delivery.
WITH p AS (SELECT batch_id, pos, CASE WHEN json_valid(record) THEN record ELSE 'null' END AS record, json_valid(record) AS ok FROM answer_items),
bad AS (SELECT DISTINCT batch_id FROM p WHERE NOT ok),
f AS (SELECT batch_id, pos, record, ok,
         CASE WHEN ok THEN json_type(record) END AS t,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_type(record, '$.question_id') END AS qt,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_type(record, '$.score') END AS st,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_type(record, '$.timestamp') END AS tt,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.question') END AS question,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.human_answer') END AS human_answer,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.llm_answer') END AS llm_answer,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.source') END AS source,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.question_id') END AS qs,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.score') END AS ss,
         CASE WHEN ok AND json_type(record) = 'OBJECT' THEN json_extract_string(record, '$.timestamp') END AS ts
      FROM p),
typed AS (SELECT batch_id, pos, ok, t, question, human_answer, llm_answer, source,
         CASE WHEN qt IS NULL OR qt = 'NULL' THEN NULL
              WHEN qt = 'DOUBLE' THEN CAST(CAST(round(CAST(qs AS DOUBLE)) AS HUGEINT) AS VARCHAR)
              ELSE qs END AS question_id,
         CASE WHEN st IS NULL OR st = 'NULL' THEN NULL
              WHEN st IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(ss AS DOUBLE) END AS score,
         st IS NOT NULL AND st <> 'NULL' AS score_given,
         CASE WHEN tt IS NULL OR tt = 'NULL' THEN NULL
              WHEN tt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts AS BIGINT)
              WHEN tt = 'DOUBLE' THEN TRY_CAST(round(CAST(ts AS DOUBLE)) AS BIGINT)
              WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(ts) AS BIGINT) END AS "timestamp",
         tt IS NOT NULL AND tt <> 'NULL' AS ts_given
      FROM f),
checked AS (SELECT typed.*, CASE
         WHEN batch_id IN (SELECT batch_id FROM bad) THEN 'malformed_file'
         WHEN t <> 'OBJECT' THEN 'not_object'
         WHEN question_id IS NULL THEN 'missing_question_id'
         WHEN question IS NULL THEN 'missing_question'
         WHEN length(question_id) > 50 THEN 'question_id_too_long'
         WHEN length(source) > 20 THEN 'source_too_long'
         WHEN score_given AND score IS NULL THEN 'bad_score'
         WHEN ts_given AND "timestamp" IS NULL THEN 'bad_timestamp' END AS reason FROM typed),
spans AS (SELECT b.batch_id, coalesce(max(i.pos) + 1, 0) AS span FROM answer_batches b LEFT JOIN answer_items i USING (batch_id) GROUP BY b.batch_id),
offs AS (SELECT batch_id, coalesce(sum(span) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM spans),
base AS (SELECT coalesce(max(id), 0) AS base FROM qa_responses),
loaded AS (SELECT c.*, CAST(base + off + pos + 1 AS BIGINT) AS id FROM checked c JOIN offs USING (batch_id), base)
SELECT id, question_id, question, human_answer, llm_answer, source, score, "timestamp" FROM qa_responses
UNION ALL
SELECT id, question_id, question, human_answer, llm_answer, source, score, "timestamp" FROM loaded WHERE reason IS NULL
