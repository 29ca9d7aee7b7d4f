"""DataFrame operators: feed flattening, windows, grace rules, text rules, de-duplication."""
