"""Reading and writing: raw tables, files, catalog tables, databases and topics."""
