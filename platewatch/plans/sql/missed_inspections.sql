-- with: insp_dated
SELECT permit, visits, last_date, usual_gap_days, days_since,
       CASE WHEN visits = 0 THEN true ELSE days_since > usual_gap_days END AS missed
FROM (
  SELECT e.PERMIT_NUMBER AS permit, count(DISTINCT i.d) AS visits, max(i.d) AS last_date,
         CASE WHEN count(DISTINCT i.d) > 1 THEN date_diff('day', min(i.d), max(i.d)) / (count(DISTINCT i.d) - 1) END AS usual_gap_days,
         CAST(date_diff('day', max(i.d), (SELECT max(d) FROM insp_dated)) AS INTEGER) AS days_since
  FROM establishments e LEFT JOIN insp_dated i ON i.RESTAURANT_PERMIT = e.PERMIT_NUMBER GROUP BY e.PERMIT_NUMBER)
