-- Counts of the recoded flag.
SELECT v AS sold_as_vacant, COUNT(v) AS count_sold_as_vacant
FROM (SELECT CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
                 WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No'
                 ELSE sold_as_vacant END AS v FROM housing) GROUP BY v
