-- Per delivery, in order: whether its file was taken, skipped or refused, and the latest time of delivery so far.
WITH bad AS (SELECT DISTINCT batch_id FROM answer_items WHERE NOT json_valid(record)),
d AS (SELECT batch_id, received_at, row_number() OVER (PARTITION BY file_path ORDER BY batch_id) > 1 AS again, batch_id IN (SELECT batch_id FROM bad) AS broken FROM answer_batches)
SELECT CAST(row_number() OVER (ORDER BY batch_id) - 1 AS BIGINT) AS micro_batch, CAST(NOT again AND NOT broken AS BIGINT) AS files_taken, CAST(again AS BIGINT) AS files_skipped, CAST(NOT again AND broken AS BIGINT) AS files_refused, max(CAST(received_at AS TIMESTAMP)) OVER (ORDER BY batch_id) AS watermark FROM d
