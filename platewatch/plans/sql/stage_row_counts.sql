-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews, top_reviews
SELECT 'joined' AS stage, count(*) AS "rows" FROM linked_reviews
UNION ALL
SELECT 'complete', count(*) FROM linked_reviews
WHERE lv_id IS NOT NULL AND yelp_id IS NOT NULL AND name IS NOT NULL AND vio_per_year IS NOT NULL
  AND four_scale_stars IS NOT NULL AND five_scale_stars IS NOT NULL AND review_text IS NOT NULL
  AND useful IS NOT NULL AND review_id IS NOT NULL
UNION ALL
SELECT 'useful', count(*) FROM linked_reviews
WHERE lv_id IS NOT NULL AND yelp_id IS NOT NULL AND name IS NOT NULL AND vio_per_year IS NOT NULL
  AND four_scale_stars IS NOT NULL AND five_scale_stars IS NOT NULL AND review_text IS NOT NULL
  AND useful IS NOT NULL AND review_id IS NOT NULL AND useful > 0
UNION ALL
SELECT 'businesses', count(DISTINCT yelp_id) FROM qualifying_reviews
UNION ALL
SELECT 'top', count(*) FROM top_reviews
