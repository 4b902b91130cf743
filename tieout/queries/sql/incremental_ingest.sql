FROM {{fill_file_ingest_job}}
