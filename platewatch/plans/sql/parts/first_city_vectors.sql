SELECT p.lv_id, p.yelp_id, p.name,
       CAST([b.stars, p.five_scale_stars, p.four_scale_stars, p.avg_disgust, p.avg_agree, p.avg_emotion,
             p.avg_sadness, p.avg_anger, p.avg_joy] AS DOUBLE[]) AS features
FROM first_city_profiles p JOIN businesses b ON b.business_id = p.yelp_id
