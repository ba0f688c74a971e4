"""Jobs over the raw tables: parsing, then the analytics of each domain."""
