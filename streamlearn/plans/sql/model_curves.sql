-- Test accuracy in percent by run and batch, the three classifiers side by side.
WITH m AS ({metrics})
SELECT run_id, batch_no,
       100 * max(value) FILTER (WHERE model_id = 'nb') AS nb_pct,
       100 * max(value) FILTER (WHERE model_id = 'sgd') AS sgd_pct,
       100 * max(value) FILTER (WHERE model_id = 'pa') AS pa_pct
FROM m
WHERE phase = 'test' AND metric = 'accuracy' AND model_id IN ('nb', 'sgd', 'pa')
GROUP BY run_id, batch_no
