"""Structured Streaming jobs. Every stream writes through a checkpoint into
an idempotent sink: a micro-batch replayed after a failure rewrites its own
output folder, so a restart neither loses nor repeats results."""
