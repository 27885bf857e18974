-- with: insp_dated, insp_summary, permit_rates
SELECT permit, name, category, vio_per_year,
       CASE WHEN count(*) OVER () > 1 THEN
         (rank() OVER (ORDER BY rate DESC) - 1) / (count(*) OVER () - 1) END AS city_share,
       CASE WHEN category IS NOT NULL AND count(*) OVER (PARTITION BY category) > 1 THEN
         (rank() OVER (PARTITION BY category ORDER BY rate DESC) - 1) / (count(*) OVER (PARTITION BY category) - 1) END AS category_share
FROM (SELECT permit, LOCATION_NAME AS name, CATEGORY_NAME AS category, vio_per_year, round(vio_per_year, 6) AS rate
      FROM establishments JOIN permit_rates ON permit = PERMIT_NUMBER WHERE vio_per_year IS NOT NULL)
