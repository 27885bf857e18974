WITH records AS (
  SELECT RESTAURANT_PERMIT AS permit, CAST(try_strptime(substr("DATE", 1, 10), '%Y-%m-%d') AS DATE) AS day, VIOLATIONS
  FROM (SELECT *, row_number() OVER (PARTITION BY SERIAL_NUMBER ORDER BY RECORD_UPDATED DESC) AS rn FROM inspections)
  WHERE rn = 1),
visits AS (
  SELECT permit, day, lead(day) OVER (PARTITION BY permit ORDER BY day) AS next_day
  FROM (SELECT DISTINCT permit, day FROM records WHERE day IS NOT NULL)),
found AS (
  SELECT DISTINCT permit, day, code
  FROM (SELECT permit, day, regexp_replace(unnest(string_split(VIOLATIONS, ',')), '^\s+|\s+$', '', 'g') AS code FROM records)
  WHERE code != '')
SELECT f.code, count(*) AS visits, count(DISTINCT f.permit) AS permits, count(v.next_day) AS followed, count(n.day) AS repeated,
       CASE WHEN count(v.next_day) > 0 THEN count(n.day) / count(v.next_day) END AS repeat_share
FROM found f JOIN visits v ON v.permit = f.permit AND v.day = f.day
LEFT JOIN found n ON n.permit = f.permit AND n.day = v.next_day AND n.code = f.code
GROUP BY f.code
