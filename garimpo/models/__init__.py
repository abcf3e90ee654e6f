"""Models trained on postings: classifiers, salary estimates, segments and forecasts."""
