SELECT DISTINCT * FROM reviews
