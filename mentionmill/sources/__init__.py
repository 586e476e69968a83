"""Data sources and sinks: exports, the landing folder, stored tables and scratch space."""
