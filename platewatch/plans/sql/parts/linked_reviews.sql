SELECT l.lv_id, l.yelp_id, c.short_name AS name, c.vio_per_year, c.four_scale_stars, c.five_scale_stars,
       r."text" AS review_text, r.votes.useful AS useful, r.review_id
FROM verified_links l JOIN clean_permits c ON c.id = l.lv_id JOIN reviews r ON r.business_id = l.yelp_id
