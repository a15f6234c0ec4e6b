-- Missing property addresses filled with the smallest address of the parcel's other sales.
SELECT h.* REPLACE (CASE WHEN h.property_address IS NULL AND h.parcel_id IS NOT NULL
         THEN (SELECT MIN(o.property_address) FROM housing o
               WHERE o.parcel_id = h.parcel_id AND o.unique_id <> h.unique_id)
         ELSE h.property_address END AS property_address)
  FROM housing h
