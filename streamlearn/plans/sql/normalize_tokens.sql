-- Tokens with non-word characters deleted, lower-cased, emptied tokens dropped.
WITH cleaned AS (
  SELECT tweet_id,
         regexp_replace(regexp_replace(
           replace(replace(replace(
             regexp_replace(regexp_replace(coalesce(tweet, ''), 'http[^ \t\n\r\f\v]*', '', 'g'),
                            '@[A-Za-z0-9_]+', '', 'g'),
             '#', ''), 'RT', ''), ':', ''),
           '[ \t\n\r\f\v]+', ' ', 'g'), '^ | $', '', 'g') AS text
  FROM tweets
), tokens AS (
  SELECT tweet_id, regexp_extract_all(text, '[A-Za-z0-9_](?:[^ ]*[A-Za-z0-9_])?|[^ A-Za-z0-9_]') AS raw
  FROM cleaned
)
SELECT tweet_id,
       list_filter(list_transform(raw, lambda t: lower(regexp_replace(t, '[^A-Za-z0-9_]', '', 'g'))),
                   lambda t: t <> '') AS tokens
FROM tokens
