"""A Spark sales warehouse that loads CRM and ERP feeds into bronze, silver and gold tables."""

__version__ = "0.1.0"
