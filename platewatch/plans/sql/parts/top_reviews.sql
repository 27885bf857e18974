SELECT regexp_replace(review_id, '[^\x00-\x7F]', '', 'g') AS rev_id, lv_id, yelp_id, name, vio_per_year,
       four_scale_stars, five_scale_stars, review_text, useful, review_id, CAST(rk AS INTEGER) AS "rank"
FROM (SELECT *, row_number() OVER (PARTITION BY yelp_id ORDER BY useful DESC, review_id) AS rk
      FROM qualifying_reviews)
WHERE rk <= 10
