-- SSE, silhouette and agreement by batch for the two smallest clustering runs.
WITH m AS ({metrics}), c AS (SELECT * FROM m WHERE phase = 'cluster'),
runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS k FROM (SELECT DISTINCT run_id FROM c)),
a AS (
  SELECT batch_no, max(value) FILTER (WHERE metric = 'sse') AS sse_a,
         max(value) FILTER (WHERE metric = 'silhouette') AS silhouette_a,
         max(value) FILTER (WHERE metric = 'agreement') AS agreement_a
  FROM c WHERE run_id = (SELECT run_id FROM runs WHERE k = 1) GROUP BY batch_no
), b AS (
  SELECT batch_no, max(value) FILTER (WHERE metric = 'sse') AS sse_b,
         max(value) FILTER (WHERE metric = 'silhouette') AS silhouette_b,
         max(value) FILTER (WHERE metric = 'agreement') AS agreement_b
  FROM c WHERE run_id = (SELECT run_id FROM runs WHERE k = 2) GROUP BY batch_no
)
SELECT coalesce(a.batch_no, b.batch_no) AS batch_no, sse_a, silhouette_a, agreement_a, sse_b, silhouette_b, agreement_b
FROM a FULL OUTER JOIN b ON a.batch_no = b.batch_no
