"""DataFrame operators: preprocessing, batching, features, learners, evaluation."""
