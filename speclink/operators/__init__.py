"""General-purpose DataFrame operators. All tolerate key skew and contain no laboratory-specific logic."""
