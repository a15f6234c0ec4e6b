-- The cleaned table after each month of sales, compared with the month before.
WITH m AS (
  SELECT DISTINCT date_trunc('month', sale_date)::DATE AS month FROM housing
), s AS (
  SELECT m.month, h.* REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date), CAST(sale_date AS DATE) AS SaleDateConverted
  FROM m JOIN housing h ON date_trunc('month', h.sale_date) <= m.month
), r AS (
  SELECT * REPLACE (CASE WHEN property_address IS NULL AND parcel_id IS NOT NULL
                         THEN MIN(property_address) OVER (PARTITION BY month, parcel_id)
                         ELSE property_address END AS property_address)
  FROM s
), d AS (
  SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS p FROM r
  QUALIFY ROW_NUMBER() OVER (PARTITION BY month, parcel_id, property_address, sale_price, sale_date, legal_reference
                             ORDER BY unique_id) = 1
), c AS (
  SELECT month, unique_id, {
      'parcel_id': parcel_id, 'land_use': land_use, 'sale_price': sale_price, 'legal_reference': legal_reference,
      'sold_as_vacant': CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
                             WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No' ELSE sold_as_vacant END,
      'owner_name': owner_name, 'acreage': acreage, 'land_value': land_value, 'building_value': building_value,
      'total_value': total_value, 'year_built': year_built, 'bedrooms': bedrooms, 'full_bath': full_bath,
      'half_bath': half_bath, 'SaleDateConverted': SaleDateConverted,
      'PropertySplitAddress': CASE WHEN strpos(property_address, ',') > 0
                                   THEN substr(property_address, 1, strpos(property_address, ',') - 1) END,
      'PropertySplitCity': CASE WHEN strpos(property_address, ',') > 0
                                THEN substr(property_address, strpos(property_address, ',') + 1)
                                ELSE property_address END,
      'OwnerSplitAddress': CASE WHEN len(p) BETWEEN 3 AND 4 THEN NULLIF(p[len(p) - 2], '') END,
      'OwnerSplitCity': CASE WHEN len(p) BETWEEN 2 AND 4 THEN NULLIF(p[len(p) - 1], '') END,
      'OwnerSplitState': CASE WHEN len(p) <= 4 THEN NULLIF(p[len(p)], '') END} AS v
  FROM d
), t AS (
  SELECT s.month, s.unique_id, c.v, lag(c.v) OVER (PARTITION BY s.unique_id ORDER BY s.month) AS old
  FROM s LEFT JOIN c USING (month, unique_id)
)
SELECT month, CASE WHEN old IS NULL THEN 'insert' WHEN v IS NULL THEN 'delete' ELSE 'update' END AS change,
       unique_id, unnest(COALESCE(v, old))
FROM t WHERE v IS DISTINCT FROM old
