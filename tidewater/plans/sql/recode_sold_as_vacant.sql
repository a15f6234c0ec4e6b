-- Flag values Y / N (after trailing trim and upper-casing) become Yes / No.
SELECT * REPLACE (CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
                 WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No'
                 ELSE sold_as_vacant END AS sold_as_vacant) FROM housing
