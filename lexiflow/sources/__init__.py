"""Table schemas, readers and writers, file listings and shared run folders."""
