-- Records per UTC month and source.
SELECT strftime(make_date(1970, 1, 1) + CAST(floor(CASE WHEN "timestamp" >= 100000000000 THEN floor("timestamp" / 1000) ELSE "timestamp" END / 86400) AS INTEGER), '%Y-%m') AS month, source, CAST(count(*) AS BIGINT) AS responses FROM qa_responses GROUP BY ALL
