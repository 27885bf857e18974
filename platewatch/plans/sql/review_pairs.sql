-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews
SELECT yelp_id,
       translate(max(review_text) FILTER (WHERE rn = 1), chr(10) || ',";', '  ') AS rev1,
       translate(max(review_text) FILTER (WHERE rn = 2), chr(10) || ',";', '  ') AS rev2
FROM (SELECT yelp_id, review_id, review_text, row_number() OVER (PARTITION BY yelp_id ORDER BY review_id) AS rn
      FROM qualifying_reviews)
WHERE rn <= 2 GROUP BY yelp_id HAVING count(*) = 2
