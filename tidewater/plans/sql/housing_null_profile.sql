-- NULL counts per housing column.
SELECT 'unique_id' AS column_name, COUNT(*) FILTER (WHERE unique_id IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE unique_id IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'parcel_id' AS column_name, COUNT(*) FILTER (WHERE parcel_id IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE parcel_id IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'land_use' AS column_name, COUNT(*) FILTER (WHERE land_use IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE land_use IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'property_address' AS column_name, COUNT(*) FILTER (WHERE property_address IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE property_address IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'sale_date' AS column_name, COUNT(*) FILTER (WHERE sale_date IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE sale_date IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'sale_price' AS column_name, COUNT(*) FILTER (WHERE sale_price IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE sale_price IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'legal_reference' AS column_name, COUNT(*) FILTER (WHERE legal_reference IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE legal_reference IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'sold_as_vacant' AS column_name, COUNT(*) FILTER (WHERE sold_as_vacant IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE sold_as_vacant IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'owner_name' AS column_name, COUNT(*) FILTER (WHERE owner_name IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE owner_name IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'owner_address' AS column_name, COUNT(*) FILTER (WHERE owner_address IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE owner_address IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'acreage' AS column_name, COUNT(*) FILTER (WHERE acreage IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE acreage IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'tax_district' AS column_name, COUNT(*) FILTER (WHERE tax_district IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE tax_district IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'land_value' AS column_name, COUNT(*) FILTER (WHERE land_value IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE land_value IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'building_value' AS column_name, COUNT(*) FILTER (WHERE building_value IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE building_value IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'total_value' AS column_name, COUNT(*) FILTER (WHERE total_value IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE total_value IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'year_built' AS column_name, COUNT(*) FILTER (WHERE year_built IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE year_built IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'bedrooms' AS column_name, COUNT(*) FILTER (WHERE bedrooms IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE bedrooms IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'full_bath' AS column_name, COUNT(*) FILTER (WHERE full_bath IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE full_bath IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
UNION ALL
SELECT 'half_bath' AS column_name, COUNT(*) FILTER (WHERE half_bath IS NULL) AS null_count, COUNT(*) AS row_count, CAST(COUNT(*) FILTER (WHERE half_bath IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM housing
