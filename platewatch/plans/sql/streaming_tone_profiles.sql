-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews, top_reviews, kept_responses, scored_responses, first_city_profiles
SELECT lv_id, avg_anger, avg_disgust, avg_fear, avg_joy, avg_sadness, avg_agree, avg_emotion, reviews_scored FROM first_city_profiles
