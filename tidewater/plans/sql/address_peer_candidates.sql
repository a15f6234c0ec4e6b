-- Sales lacking an address paired with every other sale of the parcel.
SELECT a.unique_id AS a_unique_id, a.parcel_id AS a_parcel_id, a.property_address AS a_property_address,
       b.unique_id AS b_unique_id, b.parcel_id AS b_parcel_id, b.property_address AS b_property_address,
       COALESCE(a.property_address, b.property_address) AS proposed_address
FROM housing a JOIN housing b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
