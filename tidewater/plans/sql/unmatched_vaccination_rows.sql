-- Vaccination rows without a country case row on the same location and date.
SELECT v.*,
       CASE WHEN EXISTS (SELECT 1 FROM deaths d WHERE d.location = v.location AND d.date = v.date)
              THEN 'aggregate'
            WHEN NOT EXISTS (SELECT 1 FROM deaths d WHERE d.location = v.location)
              THEN 'unknown_location'
            ELSE 'no_report_that_day' END AS reason
FROM vaccinations v
WHERE NOT EXISTS (SELECT 1 FROM deaths d WHERE d.location = v.location AND d.date = v.date
                                             AND d.continent IS NOT NULL)
