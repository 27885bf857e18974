-- with: second_top_reviews
SELECT * FROM second_top_reviews
