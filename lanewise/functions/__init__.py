"""Column expressions: parsing, exact arithmetic, dates, labels and delivery metrics."""
