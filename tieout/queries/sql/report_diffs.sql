SELECT * EXCLUDE (bank_refs, exch_refs, recon_status) FROM {{recon_report}}
