SELECT review_id, business_id, user_id, stars, "date", "text", votes.useful AS useful FROM reviews
