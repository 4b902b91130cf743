FROM {{exchange_load_job}}
