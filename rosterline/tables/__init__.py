"""Table specs, creation and all-or-nothing publishing of table versions."""
