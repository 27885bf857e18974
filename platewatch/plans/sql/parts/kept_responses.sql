SELECT review_id, batch, scored_at, tones FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC,
         CASE WHEN len(tones) = 13 THEN 0 ELSE 1 END, coalesce(array_to_string(tones, '|'), '')) AS rn
  FROM tone_responses)
WHERE rn = 1
