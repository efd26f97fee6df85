-- Normalized tokens without the stop words (trimmed, lower-cased, empty entries ignored).
WITH cleaned AS (
  SELECT tweet_id,
         regexp_replace(regexp_replace(
           replace(replace(replace(
             regexp_replace(regexp_replace(coalesce(tweet, ''), 'http[^ \t\n\r\f\v]*', '', 'g'),
                            '@[A-Za-z0-9_]+', '', 'g'),
             '#', ''), 'RT', ''), ':', ''),
           '[ \t\n\r\f\v]+', ' ', 'g'), '^ | $', '', 'g') AS text
  FROM tweets
), normalized AS (
  SELECT tweet_id,
         list_filter(list_transform(
                       regexp_extract_all(text, '[A-Za-z0-9_](?:[^ ]*[A-Za-z0-9_])?|[^ A-Za-z0-9_]'),
                       lambda t: lower(regexp_replace(t, '[^A-Za-z0-9_]', '', 'g'))),
                     lambda t: t <> '') AS tokens
  FROM cleaned
), stops AS (
  SELECT coalesce(list(DISTINCT w), []) AS words
  FROM (SELECT lower(regexp_replace(word, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS w FROM stopwords)
  WHERE w <> ''
)
SELECT tweet_id, list_filter(tokens, lambda t: NOT list_contains(stops.words, t)) AS tokens
FROM normalized, stops
