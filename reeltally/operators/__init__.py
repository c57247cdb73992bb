"""Generic, skew-tolerant DataFrame operators with no movie- or benchmark-specific logic."""
