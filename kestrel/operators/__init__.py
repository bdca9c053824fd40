"""DataFrame-in, DataFrame-out operators: relational helpers, reports, windows, text, models, recommenders, vectors."""
