"""Financial reports, taxes and accounts."""
