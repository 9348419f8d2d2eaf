SELECT * FROM stop_searches WHERE ingestion_time < TIMESTAMP '2024-07-01'
