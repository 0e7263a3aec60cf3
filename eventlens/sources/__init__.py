"""Reading and writing event tables, message topics and files."""
