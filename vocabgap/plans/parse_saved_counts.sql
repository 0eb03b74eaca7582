-- Stored word<TAB>count lines parsed into word and count.
WITH parsed AS (SELECT run_id, line_no, split_part(split_part(line, chr(13), 1), chr(9), 1) AS word,
  CASE WHEN len(string_split(split_part(line, chr(13), 1), chr(9))) >= 2
       THEN TRY_CAST(string_split(split_part(line, chr(13), 1), chr(9))[2] AS BIGINT) END AS count FROM saved_word_counts)
SELECT run_id, line_no, word, count FROM parsed
