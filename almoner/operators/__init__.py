"""General-purpose DataFrame operators, independent of filings, rules and models."""
