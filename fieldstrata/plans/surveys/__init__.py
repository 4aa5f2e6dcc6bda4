"""Reading and profiling the full surveys."""
