SELECT yelp_id, risk, worker_id FROM crowd_labels WHERE risk IN (0, 1, 2)
