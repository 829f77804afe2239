"""DataFrame-to-DataFrame operators: transforms, checks, ids, merges and reports."""
