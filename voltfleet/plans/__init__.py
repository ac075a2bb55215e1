"""Report-level compositions and the named jobs that run them over a table folder."""
