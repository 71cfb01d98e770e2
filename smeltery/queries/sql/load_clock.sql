SELECT TIMESTAMP '2025-01-01 00:00:00' AS as_of
