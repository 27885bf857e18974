SELECT v.lv_id, v.yelp_id, v.name, v.features, c.risk, c.worker_id
FROM first_city_vectors v JOIN crowd_labels c ON c.yelp_id = v.yelp_id
