"""Privacy audits of the analyst-facing tables, and a stricter mart for cases that need stronger protection."""
