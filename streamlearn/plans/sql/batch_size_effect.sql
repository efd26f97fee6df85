-- Mean of per-batch test F1 in percent by classifier and training batch size.
WITH m AS ({metrics})
SELECT model_id, batch_size, 100 * avg(value) AS mean_f1_pct, count(value) AS batches
FROM m
WHERE phase = 'test' AND metric = 'f1'
GROUP BY model_id, batch_size
