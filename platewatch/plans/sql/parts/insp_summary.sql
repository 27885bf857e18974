SELECT RESTAURANT_PERMIT AS permit, count(*) AS n, min(d) AS first_date, max(d) AS last_date
FROM insp_dated GROUP BY RESTAURANT_PERMIT
