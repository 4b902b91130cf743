WITH raw_fills AS (FROM bank_fills)
SELECT sent.arrival_no, sent.batch_id, sent.received_at, * FROM {{shared/read_fills}}
