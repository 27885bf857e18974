SELECT business_id, count(*) AS reviews, count(*) FILTER (WHERE useful > 0) AS useful_reviews,
       CAST(sum(coalesce(useful, 0)) AS BIGINT) AS useful_votes, min("date") AS first_date, max("date") AS last_date
FROM (SELECT DISTINCT review_id, business_id, votes.useful AS useful, "date" FROM reviews)
GROUP BY business_id
