-- Question texts that differ only by case or by runs of spaces, tabs and line breaks.
WITH n AS (SELECT trim(regexp_replace(lower(replace(question, chr(304), 'i' || chr(775))), '[ \t\n\r]+', ' ', 'g')) AS normalized,
                  question, question_id FROM qa_responses),
g AS (SELECT normalized, list_sort(list(DISTINCT question)) AS variants,
             CAST(count(DISTINCT question_id) AS BIGINT) AS question_ids, CAST(count(*) AS BIGINT) AS rows
      FROM n GROUP BY normalized)
SELECT * FROM g WHERE len(variants) >= 2
