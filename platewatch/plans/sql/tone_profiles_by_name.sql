SELECT business_id, tone, avg(score) AS avg_score, count(DISTINCT review_id) AS reviews_scored
FROM (SELECT review_id, substr(item, 1, strpos(item, ':') - 1) AS tone, TRY_CAST(substr(item, strpos(item, ':') + 1) AS DOUBLE) AS score
      FROM (SELECT review_id, unnest(tones) AS item
            FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY replied_at DESC, reply_id DESC) AS rn FROM tone_replies)
            WHERE rn = 1 AND len(tones) = 13)
      WHERE strpos(item, ':') > 0)
JOIN (SELECT DISTINCT review_id, business_id FROM reviews) USING (review_id)
WHERE score IS NOT NULL GROUP BY business_id, tone
