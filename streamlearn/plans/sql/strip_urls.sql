-- Every 'http' run up to the next ASCII whitespace character deleted.
SELECT tweet_id, regexp_replace(tweet, 'http[^ \t\n\r\f\v]*', '', 'g') AS text
FROM tweets
