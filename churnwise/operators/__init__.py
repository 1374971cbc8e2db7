"""DataFrame-to-DataFrame operators: features, labels, validation, models, reports."""
