"""DataFrame operators: cleaning, sessions, metrics, checks and reports."""
