-- Mean sweep accuracy per setting and its rank within the model family.
WITH m AS ({metrics}), per AS (
  SELECT run_id, model_id, split_part(model_id, '_', 1) AS family,
         avg(value) AS mean_accuracy, count(value) AS batches
  FROM m WHERE phase = 'sweep' GROUP BY run_id, model_id
)
SELECT p.run_id, p.model_id, p.family, p.mean_accuracy, p.batches,
       CAST(1 + (SELECT count(*) FROM per q WHERE q.run_id = p.run_id AND q.family = p.family
                 AND q.mean_accuracy > p.mean_accuracy) AS INTEGER) AS rank_in_family
FROM per p
