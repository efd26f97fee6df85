"""Column-level building blocks: text cleaning, hashing, stemming, scores."""
