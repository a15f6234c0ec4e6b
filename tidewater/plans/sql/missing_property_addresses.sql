-- Sales without a property address.
SELECT * FROM housing WHERE property_address IS NULL
