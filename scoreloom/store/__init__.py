"""Read, export, archive and audit the records persisted by previous runs."""
