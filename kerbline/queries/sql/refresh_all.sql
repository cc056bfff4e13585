WITH readings AS (SELECT *, 0 AS seq FROM $load_store)
SELECT * FROM $result_digest
