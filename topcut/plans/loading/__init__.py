"""Jobs that load and maintain the tables the dashboard reads."""
