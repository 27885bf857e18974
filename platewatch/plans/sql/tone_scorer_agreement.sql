-- with: kept_responses, scored_responses, lexicon_scores
SELECT t.tone, count(s.h) AS reviews, avg(s.h) AS hosted_mean, avg(s.l) AS local_mean, avg(abs(s.h - s.l)) AS mean_abs_difference,
       CASE WHEN min(s.h) < max(s.h) AND min(s.l) < max(s.l) THEN corr(s.h, s.l) END AS correlation
FROM (SELECT unnest(['anger', 'disgust', 'fear', 'joy', 'sadness', 'agree', 'emotion']) AS tone) t
LEFT JOIN (
  SELECT unnest(['anger', 'disgust', 'fear', 'joy', 'sadness', 'agree', 'emotion']) AS tone,
         unnest([anger, disgust, fear, joy, sadness, agreeableness, emotional_range]) AS h,
         unnest([tones[1], tones[2], tones[3], tones[4], tones[5], tones[12], tones[13]]) AS l
  FROM scored_responses JOIN lexicon_scores USING (review_id) WHERE len(tones) > 0) s
ON s.tone = t.tone AND s.h IS NOT NULL GROUP BY t.tone
