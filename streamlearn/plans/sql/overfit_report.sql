-- Mean train and test accuracy per classifier and batch size, the gap, and the test rank.
WITH m AS ({metrics}), per AS (
  SELECT model_id, batch_size,
         avg(value) FILTER (WHERE phase = 'train') AS train_acc,
         avg(value) FILTER (WHERE phase = 'test') AS test_acc,
         count(value) FILTER (WHERE phase = 'test') AS n_test
  FROM m
  WHERE metric = 'accuracy' AND phase IN ('train', 'test') AND model_id IN ('nb', 'sgd', 'pa')
  GROUP BY model_id, batch_size
), kept AS (SELECT * FROM per WHERE n_test > 0)
SELECT model_id, batch_size, train_acc, test_acc, train_acc - test_acc AS gap,
       CAST(1 + (SELECT count(*) FROM kept q WHERE q.batch_size IS NOT DISTINCT FROM k.batch_size
                 AND q.test_acc > k.test_acc) AS INTEGER) AS rank
FROM kept k
