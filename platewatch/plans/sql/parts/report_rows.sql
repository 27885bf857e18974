SELECT p.name, l.features[1] AS score, p.vio_per_year,
       CASE WHEN l.risk = 0 THEN 'Low' WHEN l.risk = 1 THEN 'Medium' ELSE 'High' END AS risk
FROM labelled l JOIN first_city_profiles p ON p.lv_id = l.lv_id
