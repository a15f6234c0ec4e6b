-- Raw flag values with their non-NULL counts.
SELECT sold_as_vacant, COUNT(sold_as_vacant) AS count_sold_as_vacant FROM housing GROUP BY sold_as_vacant
