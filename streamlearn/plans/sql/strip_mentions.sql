-- Every '@' followed by ASCII word characters deleted.
SELECT tweet_id, regexp_replace(tweet, '@[A-Za-z0-9_]+', '', 'g') AS text
FROM tweets
