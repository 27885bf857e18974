-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews
SELECT * FROM linked_reviews
