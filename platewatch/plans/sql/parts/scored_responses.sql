SELECT review_id,
       CASE WHEN strpos(tones[1], ':') > 0 THEN TRY_CAST(regexp_extract(tones[1], '^[^:]*:(.*)$', 1) AS DOUBLE) END AS anger,
       CASE WHEN strpos(tones[2], ':') > 0 THEN TRY_CAST(regexp_extract(tones[2], '^[^:]*:(.*)$', 1) AS DOUBLE) END AS disgust,
       CASE WHEN strpos(tones[3], ':') > 0 THEN TRY_CAST(regexp_extract(tones[3], '^[^:]*:(.*)$', 1) AS DOUBLE) END AS fear,
       CASE WHEN strpos(tones[4], ':') > 0 THEN TRY_CAST(regexp_extract(tones[4], '^[^:]*:(.*)$', 1) AS DOUBLE) END AS joy,
       CASE WHEN strpos(tones[5], ':') > 0 THEN TRY_CAST(regexp_extract(tones[5], '^[^:]*:(.*)$', 1) AS DOUBLE) END AS sadness,
       CASE WHEN strpos(tones[12], ':') > 0 THEN TRY_CAST(regexp_extract(tones[12], '^[^:]*:(.*)$', 1) AS DOUBLE) END AS agreeableness,
       CASE WHEN strpos(tones[13], ':') > 0 THEN TRY_CAST(regexp_extract(tones[13], '^[^:]*:(.*)$', 1) AS DOUBLE) END AS emotional_range
FROM kept_responses WHERE len(tones) = 13
