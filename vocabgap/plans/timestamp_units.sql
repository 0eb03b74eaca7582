-- Rows stored in seconds, milliseconds or null, with their first and last month.
SELECT CASE WHEN "timestamp" IS NULL THEN 'null' WHEN "timestamp" >= 100000000000 THEN 'milliseconds' ELSE 'seconds' END AS unit,
       CAST(count(*) AS BIGINT) AS rows, min(strftime(make_date(1970, 1, 1) + CAST(floor(CASE WHEN "timestamp" >= 100000000000 THEN floor("timestamp" / 1000) ELSE "timestamp" END / 86400) AS INTEGER), '%Y-%m')) AS first_month, max(strftime(make_date(1970, 1, 1) + CAST(floor(CASE WHEN "timestamp" >= 100000000000 THEN floor("timestamp" / 1000) ELSE "timestamp" END / 86400) AS INTEGER), '%Y-%m')) AS last_month
FROM qa_responses GROUP BY 1
