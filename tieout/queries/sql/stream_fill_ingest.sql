FROM {{ledger_upsert}}
