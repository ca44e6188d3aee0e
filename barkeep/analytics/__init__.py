"""Price and ingestion analytics, implemented as DataFrame transformations."""
