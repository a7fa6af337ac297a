"""Statistical models of the stored time series and their revisions in the feed."""
