SELECT * EXCLUDE (bank_records, exchange_records, is_break, is_critical) FROM {{shared/report}}
