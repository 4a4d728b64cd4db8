"""The data model: from raw extracts to clean orders, the star schema and its SQL views."""
