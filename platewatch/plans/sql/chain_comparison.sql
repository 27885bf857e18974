-- with: insp_dated, insp_summary, permit_rates
SELECT trim(lower(LOCATION_NAME)) AS chain, count(*) AS branches, avg(vio_per_year) AS mean_rate, min(vio_per_year) AS min_rate,
       max(vio_per_year) AS max_rate,
       CASE WHEN min(vio_per_year) = max(vio_per_year) THEN 0e0 ELSE round(stddev_samp(vio_per_year), 6) END AS rate_stddev,
       min(four_band) AS worst_band, max(four_band) AS best_band
FROM establishments JOIN permit_rates ON permit = PERMIT_NUMBER WHERE vio_per_year IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
