-- with: insp_dated, insp_summary, permit_rates, street_words, permit_addresses, clean_permits, verified_links, linked_reviews, qualifying_reviews, top_reviews, lexicon_scores
SELECT t.lv_id, t.yelp_id, t.name, t.vio_per_year, t.four_scale_stars, t.five_scale_stars,
       avg(s.tones[1]) AS avg_anger, avg(s.tones[2]) AS avg_disgust, avg(s.tones[3]) AS avg_fear,
       avg(s.tones[4]) AS avg_joy, avg(s.tones[5]) AS avg_sadness, avg(s.tones[12]) AS avg_agree,
       avg(s.tones[13]) AS avg_emotion, count(*) AS reviews_scored
FROM top_reviews t JOIN lexicon_scores s ON s.review_id = t.review_id
WHERE len(s.tones) > 0
GROUP BY t.lv_id, t.yelp_id, t.name, t.vio_per_year, t.four_scale_stars, t.five_scale_stars
