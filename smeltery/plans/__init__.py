"""DataFrame transformations that define the warehouse's tables and reports."""
