SELECT regexp_replace(review_id, '[^\x00-\x7F]', '', 'g') AS rev_id, yid, vio_per_year, four_star, five_star,
       review_text, useful, review_id, CAST(rk AS INTEGER) AS "rank"
FROM (SELECT *, row_number() OVER (PARTITION BY yid ORDER BY useful DESC, review_id) AS rk
      FROM (SELECT DISTINCT r.review_id, s.yid, s.vio_per_year, s.four_star, s.five_star,
                   r."text" AS review_text, r.votes.useful AS useful
            FROM reviews r JOIN second_city_rates s ON s.yid = r.business_id
            WHERE r.review_id IS NOT NULL AND r.business_id IS NOT NULL AND r.user_id IS NOT NULL
              AND r.stars IS NOT NULL AND r."date" IS NOT NULL AND r."text" IS NOT NULL AND r.votes IS NOT NULL
              AND r."type" IS NOT NULL AND r.votes.useful > 2))
WHERE rk <= 10
