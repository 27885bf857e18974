SELECT business_id, CAST(rk AS INTEGER) AS "rank", review_id, useful, "text"
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY useful DESC, review_id) AS rk
      FROM (SELECT DISTINCT business_id, review_id, votes.useful AS useful, "text" FROM reviews
            WHERE "text" IS NOT NULL AND votes.useful > 0))
WHERE rk <= 10
