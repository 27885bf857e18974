-- with: lexicon_scores
SELECT review_id, tones FROM lexicon_scores
