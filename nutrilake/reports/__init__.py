"""Public-health metrics derived from the visits and the store."""
