-- Wide CSV metric logs (one row per line) as one long table of values.
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM metric_logs
), headers AS (
  SELECT file_name,
         list_transform(string_split(line, ','),
                        lambda x: regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS raw_names
  FROM lines WHERE line_no = 1
), named AS (
  SELECT file_name,
         CASE WHEN raw_names[-1] = '' THEN raw_names[1:len(raw_names) - 1] ELSE raw_names END AS names
  FROM headers
), data AS (
  SELECT l.file_name, string_split(l.line, ',') AS fields, n.names
  FROM lines l JOIN named n USING (file_name)
  WHERE l.line_no > 1
    AND regexp_replace(l.line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') <> ''
    AND len(string_split(l.line, ',')) = len(n.names) AND len(n.names) >= 2
), facts AS (
  SELECT fields, names,
         regexp_extract(file_name, 'runs/([^/]+)', 1) AS run_id,
         CASE WHEN regexp_matches(file_name, '(^|/)training/supervised-[^/]*$') THEN 'train'
              WHEN regexp_matches(file_name, '(^|/)testing/[^/]*$') THEN 'test'
              WHEN regexp_matches(file_name, '(^|/)training/unsupervised-[^/]*$') THEN 'cluster'
              WHEN regexp_matches(file_name, '(^|/)hyperparam/[^/]*$') THEN 'sweep' END AS phase,
         TRY_CAST(NULLIF(regexp_extract(file_name, '(\d+)\.csv$', 1), '') AS INTEGER) AS size_in_name
  FROM data
), cells AS (
  SELECT run_id, phase,
         CASE WHEN phase = 'sweep' THEN NULL ELSE size_in_name END AS batch_size,
         TRY_CAST(regexp_replace(fields[1], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS BIGINT) AS batch_no,
         lower(names[pos]) AS name,
         regexp_replace(fields[pos], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS field
  FROM facts, unnest(range(2, len(names) + 1)) AS t(pos)
  WHERE phase IS NOT NULL
), split_names AS (
  SELECT *, string_split_regex(name, ' +') AS words FROM cells
)
SELECT run_id, phase, batch_size, batch_no,
       CASE WHEN phase = 'cluster' THEN 'kmeans'
            WHEN phase = 'sweep' THEN array_to_string(words[1:len(words) - 1], '_')
            ELSE words[1] END AS model_id,
       CASE WHEN phase = 'cluster' THEN CASE name WHEN 'sse' THEN 'sse' WHEN 'silhouette score' THEN 'silhouette'
                                                  WHEN 'accuracy' THEN 'agreement' END
            WHEN phase = 'sweep' THEN words[-1]
            WHEN array_to_string(words[2:], '_') = 'score' THEN 'accuracy'
            ELSE array_to_string(words[2:], '_') END AS metric,
       CASE WHEN lower(field) = 'nan' THEN NULL ELSE TRY_CAST(field AS DOUBLE) END AS value
FROM split_names
