-- Test F1, precision and recall of naive Bayes in percent by run and batch.
WITH m AS ({metrics})
SELECT run_id, batch_no,
       100 * max(value) FILTER (WHERE metric = 'f1') AS f1_pct,
       100 * max(value) FILTER (WHERE metric = 'precision') AS precision_pct,
       100 * max(value) FILTER (WHERE metric = 'recall') AS recall_pct
FROM m
WHERE phase = 'test' AND model_id = 'nb' AND metric IN ('f1', 'precision', 'recall')
GROUP BY run_id, batch_no
