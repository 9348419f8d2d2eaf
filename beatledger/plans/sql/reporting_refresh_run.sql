-- uses: earlier_reader_totals, reader_totals
SELECT 1 AS stage, * FROM earlier_reader_totals
UNION ALL SELECT 2, * FROM reader_totals
