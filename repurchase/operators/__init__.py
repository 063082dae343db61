"""DataFrame operators: features and labels, customer profiles, weekly series,
data-quality audits, ranking and approximate summaries."""
