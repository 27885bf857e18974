-- with: verified_links
SELECT v.lv_id, v.yelp_id, v.inspection_date, v.previous_date, v.demerits, count(r.review_id) AS reviews,
       avg(r.stars) AS mean_stars, CAST(coalesce(sum(r.useful), 0) AS BIGINT) AS useful_votes
FROM (
  SELECT l.lv_id, l.yelp_id, i.d AS inspection_date, i.demerits,
         lag(i.d) OVER (PARTITION BY l.lv_id ORDER BY i.d) AS previous_date
  FROM verified_links l JOIN (
    SELECT RESTAURANT_PERMIT, CAST(try_strptime(substr("DATE", 1, 10), '%Y-%m-%d') AS DATE) AS d, max(INSPECTION_DEMERITS) AS demerits
    FROM (SELECT *, row_number() OVER (PARTITION BY SERIAL_NUMBER ORDER BY RECORD_UPDATED DESC) AS rn FROM inspections)
    WHERE rn = 1 GROUP BY 1, 2) i ON i.RESTAURANT_PERMIT = l.lv_id
  WHERE i.d IS NOT NULL) v
LEFT JOIN (
  SELECT DISTINCT review_id, business_id, stars, coalesce(votes.useful, 0) AS useful,
         CAST(try_strptime(substr("date", 1, 10), '%Y-%m-%d') AS DATE) AS day FROM reviews) r
ON r.business_id = v.yelp_id AND r.day < v.inspection_date AND (v.previous_date IS NULL OR r.day >= v.previous_date)
GROUP BY ALL
