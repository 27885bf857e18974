-- with: street_words, permit_addresses
SELECT permit, raw_address, address FROM permit_addresses
