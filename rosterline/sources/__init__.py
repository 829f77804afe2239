"""Sources and sinks: stored tables, landed CSV drops and JDBC databases."""
