SELECT * EXCLUDE (bank_refs, exch_refs, is_break, is_critical) FROM {{shared/loaded_report}}
