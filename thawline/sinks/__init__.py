"""Output sinks: versioned folders, upsert tables, named documents and scratch tables."""
