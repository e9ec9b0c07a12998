SELECT * FROM {{ingest_export_files}}
