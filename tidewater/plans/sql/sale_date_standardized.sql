-- Sale dates at midnight plus the calendar day.
SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date), CAST(sale_date AS DATE) AS SaleDateConverted FROM housing
