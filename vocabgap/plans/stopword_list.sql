-- Distinct entries of the bilingual stopword list, exactly as stored.
SELECT DISTINCT word AS stop FROM stopword_entries WHERE list_name = 'bilingual'
