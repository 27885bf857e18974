-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits
SELECT coalesce(p.zip5, b.zip5) AS zip5, coalesce(p.permits, 0) AS permits, coalesce(b.businesses, 0) AS businesses,
       CAST(coalesce(p.permits, 0) * coalesce(b.businesses, 0) AS BIGINT) AS pairs
FROM (SELECT split_part(zip, '-', 1) AS zip5, count(*) AS permits FROM clean_permits GROUP BY 1) p
FULL OUTER JOIN (
  SELECT list_filter(regexp_extract_all(full_address, '[0-9]+'), lambda x: length(x) = 5)[-1] AS zip5,
         count(*) AS businesses
  FROM businesses WHERE city = 'Las Vegas' GROUP BY 1) b
ON p.zip5 IS NOT DISTINCT FROM b.zip5
