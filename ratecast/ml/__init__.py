"""Train/test splitting, class balancing, training and scoring for the rate direction classifiers."""
