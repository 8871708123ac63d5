"""DataFrame operators: timelines, labels, splits, metrics, quality, boosting."""
