"""Named measures that support arbitrary filters and grouping, and the dashboard cards built on them."""
