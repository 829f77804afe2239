"""End-to-end jobs built from the operators: daily, local and incremental loads."""
