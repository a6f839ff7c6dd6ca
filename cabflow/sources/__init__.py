"""Where trips come from: JSON payloads, CSV files, in-memory records, stored tables, a generator."""
