-- '#', then 'RT', then ':' deleted, in that order.
SELECT tweet_id, replace(replace(replace(tweet, '#', ''), 'RT', ''), ':', '') AS text
FROM tweets
