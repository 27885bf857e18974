SELECT lv_id, yelp_id FROM (
  SELECT lv_id, yelp_id FROM verified_pairs
  WHERE lv_id IN (SELECT lv_id FROM verified_pairs GROUP BY lv_id HAVING count(*) = 1)) s
WHERE yelp_id IN (SELECT yelp_id FROM verified_pairs
                  WHERE lv_id IN (SELECT lv_id FROM verified_pairs GROUP BY lv_id HAVING count(*) = 1)
                  GROUP BY yelp_id HAVING count(*) = 1)
