SELECT yid, null_rate, four_mismatch, five_mismatch, unknown_id FROM (
  SELECT s.yid, s.vio_per_year IS NULL AS null_rate,
    CASE WHEN s.vio_per_year IS NULL THEN false ELSE
      (CASE WHEN s.vio_per_year < 1.456895 THEN 4 WHEN s.vio_per_year < 1.994475 THEN 3
            WHEN s.vio_per_year < 2.990196 THEN 2 ELSE 1 END) IS DISTINCT FROM s.four_star END AS four_mismatch,
    CASE WHEN s.vio_per_year IS NULL THEN false ELSE
      (CASE WHEN s.vio_per_year < 1.354112 THEN 5 WHEN s.vio_per_year < 1.749172 THEN 4
            WHEN s.vio_per_year < 2.184831 THEN 3 WHEN s.vio_per_year < 3.434874 THEN 2 ELSE 1 END)
      IS DISTINCT FROM s.five_star END AS five_mismatch,
    b.business_id IS NULL AS unknown_id
  FROM second_city_rates s LEFT JOIN (SELECT DISTINCT business_id FROM businesses) b ON b.business_id = s.yid)
WHERE null_rate OR four_mismatch OR five_mismatch OR unknown_id
