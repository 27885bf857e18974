SELECT review_id, batch, scored_at, tones FROM tone_responses
