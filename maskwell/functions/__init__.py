"""See the package docstring of maskwell."""
