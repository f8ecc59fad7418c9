"""DataFrame -> DataFrame transforms. They do no I/O and never collect table
data, so the same function serves a table and a streaming micro-batch."""
