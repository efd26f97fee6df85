-- Messages labelled 0 or 4 with their split, label and unchanged text.
SELECT tweet_id, split, sentiment AS label, tweet AS text
FROM tweets
WHERE sentiment IN (0, 4)
