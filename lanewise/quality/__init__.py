"""Data-quality reports on issues in the raw extracts and the corrections applied during cleaning."""
