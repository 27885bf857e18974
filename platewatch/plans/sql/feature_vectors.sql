-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews, top_reviews, kept_responses, scored_responses, first_city_profiles, first_city_vectors
SELECT * FROM first_city_vectors
