"""streamlearn: incremental learning on labelled short messages with Spark.

Messages arrive as a table or as a stream of JSON envelopes. They are cleaned
into tokens, hashed into sparse feature maps and fed batch by batch to naive
Bayes, linear (SGD, passive-aggressive) and mini-batch k-means learners whose
state is kept as versioned tables. Metrics of past runs are read back from CSV
logs and summarised into reports.

Row-sized work always runs on Spark executors; only model-sized state (bounded
by the number of hash buckets) and scalars reach the Spark driver.
"""

__version__ = "0.1.0"
