SELECT DISTINCT * FROM linked_reviews
WHERE lv_id IS NOT NULL AND yelp_id IS NOT NULL AND name IS NOT NULL AND vio_per_year IS NOT NULL
  AND four_scale_stars IS NOT NULL AND five_scale_stars IS NOT NULL AND review_text IS NOT NULL
  AND useful IS NOT NULL AND review_id IS NOT NULL AND useful > 0
