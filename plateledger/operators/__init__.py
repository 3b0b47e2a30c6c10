"""DataFrame-to-DataFrame operators: cleaning, reports, history, extraction."""
