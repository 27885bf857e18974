SELECT permit, inspections, first_date, last_date, span_years, vio_per_year,
  CAST(CASE WHEN vio_per_year IS NULL THEN NULL WHEN vio_per_year < 1.456895 THEN 4
            WHEN vio_per_year < 1.994475 THEN 3 WHEN vio_per_year < 2.990196 THEN 2 ELSE 1 END AS INTEGER) AS four_band,
  CAST(CASE WHEN vio_per_year IS NULL THEN NULL WHEN vio_per_year < 1.354112 THEN 5
            WHEN vio_per_year < 1.749172 THEN 4 WHEN vio_per_year < 2.184831 THEN 3
            WHEN vio_per_year < 3.434874 THEN 2 ELSE 1 END AS INTEGER) AS five_band
FROM (
  SELECT *, CAST(inspections AS DOUBLE) / CASE WHEN span_years = 0 THEN 1e0 ELSE span_years END AS vio_per_year
  FROM (
    SELECT permit, n AS inspections, first_date, last_date,
      ((year(last_date) - year(first_date)) * 12 + month(last_date) - month(first_date)) / 12e0 AS span_years
    FROM insp_summary))
