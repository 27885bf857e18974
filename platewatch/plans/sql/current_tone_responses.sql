-- with: kept_responses
SELECT * FROM kept_responses
