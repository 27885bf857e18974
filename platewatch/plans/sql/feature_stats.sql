-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews, top_reviews, kept_responses, scored_responses, first_city_profiles, first_city_vectors
SELECT CAST(pos - 1 AS INTEGER) AS position,
       ['stars', 'five_band', 'four_band', 'disgust', 'agree', 'emotion', 'sadness', 'anger', 'joy'][pos] AS feature,
       avg(v) AS mean, var_samp(v) AS variance, count(*) AS n
FROM (SELECT unnest(features) AS v, generate_subscripts(features, 1) AS pos FROM first_city_vectors
      WHERE list_bool_and(list_transform(features, lambda x: x IS NOT NULL)))
GROUP BY pos
