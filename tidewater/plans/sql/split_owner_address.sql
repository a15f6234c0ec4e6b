-- Owner address cut at commas and dots, parts counted from the right.
SELECT unique_id, owner_address,
       CASE WHEN len(p) <= 4 AND len(p) >= 3 THEN NULLIF(p[len(p) - 3 + 1], '') END AS OwnerSplitAddress,
       CASE WHEN len(p) <= 4 AND len(p) >= 2 THEN NULLIF(p[len(p) - 2 + 1], '') END AS OwnerSplitCity,
       CASE WHEN len(p) <= 4 AND len(p) >= 1 THEN NULLIF(p[len(p) - 1 + 1], '') END AS OwnerSplitState
FROM (SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS p FROM housing)
