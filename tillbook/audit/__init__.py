"""Reading and writing the audit log."""
