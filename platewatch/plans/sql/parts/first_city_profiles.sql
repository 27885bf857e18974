SELECT t.lv_id, t.yelp_id, t.name, t.vio_per_year, t.four_scale_stars, t.five_scale_stars,
       avg(s.anger) AS avg_anger, avg(s.disgust) AS avg_disgust, avg(s.fear) AS avg_fear, avg(s.joy) AS avg_joy,
       avg(s.sadness) AS avg_sadness, avg(s.agreeableness) AS avg_agree, avg(s.emotional_range) AS avg_emotion,
       count(*) AS reviews_scored
FROM top_reviews t JOIN scored_responses s ON s.review_id = t.review_id
GROUP BY t.lv_id, t.yelp_id, t.name, t.vio_per_year, t.four_scale_stars, t.five_scale_stars
