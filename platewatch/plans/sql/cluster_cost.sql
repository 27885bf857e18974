-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews, top_reviews, kept_responses, scored_responses, first_city_profiles, first_city_vectors
SELECT count(*) AS points, coalesce(sum(d), 0e0) AS distance_sum, coalesce(sum(d * d), 0e0) AS squared_sum
FROM (SELECT min(list_distance(v.features, [c.stars, c.five_band, c.four_band, c.disgust, c.agree, c.emotion, c.sadness,
                                           c.anger, c.joy])) AS d
      FROM (SELECT features, row_number() OVER () AS n FROM first_city_vectors
            WHERE len(list_filter(features, lambda x: x IS NULL)) = 0) v CROSS JOIN cluster_centres c GROUP BY v.n)
