-- with: verified_links
SELECT lv_id, yelp_id FROM verified_links
