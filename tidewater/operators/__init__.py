"""DataFrame-to-DataFrame operators, usable on tables and streams alike."""
