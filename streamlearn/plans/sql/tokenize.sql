-- Word spans and single punctuation tokens of each cleaned message.
WITH cleaned AS (
  SELECT tweet_id,
         regexp_replace(regexp_replace(
           replace(replace(replace(
             regexp_replace(regexp_replace(coalesce(tweet, ''), 'http[^ \t\n\r\f\v]*', '', 'g'),
                            '@[A-Za-z0-9_]+', '', 'g'),
             '#', ''), 'RT', ''), ':', ''),
           '[ \t\n\r\f\v]+', ' ', 'g'), '^ | $', '', 'g') AS text
  FROM tweets
)
SELECT tweet_id,
       regexp_extract_all(text, '[A-Za-z0-9_](?:[^ ]*[A-Za-z0-9_])?|[^ A-Za-z0-9_]') AS tokens
FROM cleaned
