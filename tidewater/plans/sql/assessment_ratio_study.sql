-- Assessed value against sale price per tax district and land use.
WITH sales AS (
WITH s AS (SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date), CAST(sale_date AS DATE) AS SaleDateConverted FROM housing), r AS (SELECT h.* REPLACE (CASE WHEN h.property_address IS NULL AND h.parcel_id IS NOT NULL
         THEN (SELECT MIN(o.property_address) FROM s o
               WHERE o.parcel_id = h.parcel_id AND o.unique_id <> h.unique_id)
         ELSE h.property_address END AS property_address)
  FROM s h)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                            legal_reference ORDER BY unique_id) AS rn
  FROM r) WHERE rn = 1
), ratios AS (
  SELECT *, total_value / sale_price AS ratio FROM sales
  WHERE isfinite(sale_price) AND isfinite(total_value) AND sale_price > 0 AND total_value > 0
), middle AS (
  SELECT tax_district, land_use, median(ratio) AS median_ratio FROM ratios GROUP BY ALL
)
SELECT r.tax_district, r.land_use, count(*) AS sales, m.median_ratio,
       100 * avg(abs(r.ratio - m.median_ratio)) / m.median_ratio AS dispersion,
       avg(r.ratio) / (sum(r.total_value) / sum(r.sale_price)) AS price_related_differential
FROM ratios r JOIN middle m ON r.tax_district IS NOT DISTINCT FROM m.tax_district AND r.land_use IS NOT DISTINCT FROM m.land_use
GROUP BY r.tax_district, r.land_use, m.median_ratio
