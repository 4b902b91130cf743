SELECT trade_number, fill_sequence, created_at, updated_at FROM {{ledger_upsert}}
