SELECT * FROM crimes WHERE ingestion_time < TIMESTAMP '2024-07-01'
