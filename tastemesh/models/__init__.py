"""Models fitted to the ratings: predictors, rankers, segments and embeddings."""
