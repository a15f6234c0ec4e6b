-- Property address split at the first comma.
SELECT unique_id, property_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, 1, strpos(property_address, ',') - 1) END AS PropertySplitAddress,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, strpos(property_address, ',') + 1)
            ELSE property_address END AS PropertySplitCity
FROM housing
