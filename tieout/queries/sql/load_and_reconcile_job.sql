WITH after_files AS {{fill_file_ingest_job}}, stored AS (FROM after_files),
applied AS (SELECT *, arrival_no AS turn FROM {{shared/valid_fills}}),
fills AS (SELECT *, trade_date_aest AS trade_date FROM {{shared/upserted}}),
trades AS (SELECT *, trade_date_utc::DATE AS trade_date FROM {{exchange_load_job}})
SELECT * EXCLUDE (bank_records, exchange_records, is_break, is_critical) FROM {{shared/compared}}
