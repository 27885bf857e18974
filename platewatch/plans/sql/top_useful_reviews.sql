-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews, top_reviews
SELECT * FROM top_reviews
