"""Column expressions shared by every job: null tokens, numbers, wall times, rendering, names."""
