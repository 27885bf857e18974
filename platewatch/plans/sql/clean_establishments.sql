-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits
SELECT * FROM clean_permits
