-- with: second_top_reviews, kept_responses, scored_responses
SELECT p.yid AS yelp_id,
       CAST([b.stars, p.five_star, p.four_star, p.avg_disgust, p.avg_agree, p.avg_emotion, p.avg_sadness,
             p.avg_anger, p.avg_joy] AS DOUBLE[]) AS features
FROM (SELECT t.yid, t.four_star, t.five_star, avg(s.disgust) AS avg_disgust, avg(s.agreeableness) AS avg_agree,
             avg(s.emotional_range) AS avg_emotion, avg(s.sadness) AS avg_sadness, avg(s.anger) AS avg_anger,
             avg(s.joy) AS avg_joy
      FROM second_top_reviews t JOIN scored_responses s ON s.review_id = t.review_id
      GROUP BY t.yid, t.four_star, t.five_star) p
JOIN businesses b ON b.business_id = p.yid
