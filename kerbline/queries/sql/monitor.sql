WITH readings AS $ingest_stream
SELECT * FROM $result_digest
