"""Reading the books, attaching rows to clients, and detecting new rows."""
