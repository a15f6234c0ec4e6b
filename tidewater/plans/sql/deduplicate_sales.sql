-- Repaired sales, lowest unique_id of each group.
WITH s AS (SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date), CAST(sale_date AS DATE) AS SaleDateConverted FROM housing), r AS (SELECT h.* REPLACE (CASE WHEN h.property_address IS NULL AND h.parcel_id IS NOT NULL
         THEN (SELECT MIN(o.property_address) FROM s o
               WHERE o.parcel_id = h.parcel_id AND o.unique_id <> h.unique_id)
         ELSE h.property_address END AS property_address)
  FROM s h)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                            legal_reference ORDER BY unique_id) AS rn
  FROM r) WHERE rn = 1
