SELECT n.review_id,
  CASE WHEN n.n > 0 THEN [
    least(1e0, coalesce(h.w0, 0) / n.n), least(1e0, coalesce(h.w1, 0) / n.n), least(1e0, coalesce(h.w2, 0) / n.n),
    least(1e0, coalesce(h.w3, 0) / n.n), least(1e0, coalesce(h.w4, 0) / n.n), least(1e0, coalesce(h.w5, 0) / n.n),
    least(1e0, coalesce(h.w6, 0) / n.n), least(1e0, coalesce(h.w7, 0) / n.n), least(1e0, coalesce(h.w8, 0) / n.n),
    least(1e0, coalesce(h.w9, 0) / n.n), least(1e0, coalesce(h.w10, 0) / n.n), least(1e0, coalesce(h.w11, 0) / n.n),
    least(1e0, coalesce(h.w12, 0) / n.n)]
  ELSE CAST([] AS DOUBLE[]) END AS tones
FROM (SELECT review_id, CAST(coalesce(len(regexp_extract_all(lower("text"), '\p{L}+')), 0) AS DOUBLE) AS n
      FROM (SELECT DISTINCT review_id, "text" FROM reviews)) n
LEFT JOIN (
  SELECT review_id,
    sum(w) FILTER (WHERE tone_idx = 0) AS w0, sum(w) FILTER (WHERE tone_idx = 1) AS w1,
    sum(w) FILTER (WHERE tone_idx = 2) AS w2, sum(w) FILTER (WHERE tone_idx = 3) AS w3,
    sum(w) FILTER (WHERE tone_idx = 4) AS w4, sum(w) FILTER (WHERE tone_idx = 5) AS w5,
    sum(w) FILTER (WHERE tone_idx = 6) AS w6, sum(w) FILTER (WHERE tone_idx = 7) AS w7,
    sum(w) FILTER (WHERE tone_idx = 8) AS w8, sum(w) FILTER (WHERE tone_idx = 9) AS w9,
    sum(w) FILTER (WHERE tone_idx = 10) AS w10, sum(w) FILTER (WHERE tone_idx = 11) AS w11,
    sum(w) FILTER (WHERE tone_idx = 12) AS w12
  FROM (SELECT t.review_id, x.tone_idx, x.w
        FROM (SELECT review_id, unnest(regexp_extract_all(lower("text"), '\p{L}+')) AS token
              FROM (SELECT DISTINCT review_id, "text" FROM reviews)) t
        JOIN (SELECT token, tone_idx, sum(weight) AS w
              FROM (SELECT DISTINCT token, tone_idx, weight FROM tone_lexicon) GROUP BY token, tone_idx) x
          ON x.token = t.token)
  GROUP BY review_id) h ON h.review_id = n.review_id
