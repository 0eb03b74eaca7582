-- Spellings of one source that differ only by case or surrounding whitespace.
WITH s AS (SELECT source, count(*) AS n FROM qa_responses GROUP BY source)
SELECT lower(trim(source, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS normalized, coalesce(list_sort(list(source) FILTER (WHERE source IS NOT NULL)), CAST([] AS VARCHAR[])) AS variants,
       CAST(count(*) AS BIGINT) AS variant_count, CAST(sum(n) AS BIGINT) AS rows
FROM s GROUP BY lower(trim(source, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))
