"""Text-corpus operators: cleaning, de-duplication, scans and token counting for training data."""
