"""A PySpark blockchain data warehouse that builds validated fact tables and marts from raw block documents."""

__version__ = "0.1.0"
