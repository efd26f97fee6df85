-- Labelled training rows numbered in corpus order and cut into batches of 5,000.
SELECT tweet_id, sentiment, row_no, (row_no - 1) // 5000 AS batch_no
FROM (
  SELECT tweet_id, sentiment,
         row_number() OVER (ORDER BY tweet_id, sentiment NULLS FIRST, tweet NULLS FIRST) AS row_no
  FROM tweets
  WHERE split = 'train' AND sentiment IN (0, 4)
)
