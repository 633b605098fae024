"""The project's tables as DataFrame plans, from raw exports to marts."""
