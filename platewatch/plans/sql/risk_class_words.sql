WITH texts AS (
  SELECT review_id, business_id, list_distinct(regexp_extract_all(lower("text"), '\p{L}+')) AS words
  FROM (SELECT DISTINCT review_id, business_id, "text" FROM reviews)
  WHERE business_id IN (SELECT yelp_id FROM crowd_labels WHERE risk IN (0, 1, 2))
    AND len(regexp_extract_all(lower("text"), '\p{L}+')) > 0),
sides AS (
  SELECT c.risk, t.review_id, t.words,
         t.business_id IN (SELECT yelp_id FROM crowd_labels l WHERE l.risk = c.risk) AS inside
  FROM texts t, (SELECT unnest([0, 1, 2]) AS risk) c),
totals AS (SELECT risk, count(*) FILTER (inside) AS all_inside, count(*) FILTER (NOT inside) AS all_outside FROM sides GROUP BY risk)
SELECT w.risk, w.word, w.inside, w.outside,
       round(ln(((w.inside + 0.5e0) / (t.all_inside + 1)) / ((w.outside + 0.5e0) / (t.all_outside + 1))), 6) AS weight
FROM (SELECT risk, word, count(*) FILTER (inside) AS inside, count(*) FILTER (NOT inside) AS outside
      FROM (SELECT risk, inside, unnest(words) AS word FROM sides) GROUP BY risk, word) w
JOIN totals t ON t.risk = w.risk
WHERE w.inside > 0
