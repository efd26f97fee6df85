-- ASCII whitespace runs collapsed to one space, ends trimmed (no-break spaces stay).
SELECT tweet_id, regexp_replace(regexp_replace(tweet, '[ \t\n\r\f\v]+', ' ', 'g'), '^ | $', '', 'g') AS text
FROM tweets
