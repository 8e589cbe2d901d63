"""Table schemas, and the readers and writers built on them."""
