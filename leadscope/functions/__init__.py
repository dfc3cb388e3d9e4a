"""Column builders: CRM text dates and month keys, landing paths, name keys, and theme labels."""
