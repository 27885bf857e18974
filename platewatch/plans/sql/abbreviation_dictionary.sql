-- with: street_words
SELECT short, word AS "full" FROM street_words
