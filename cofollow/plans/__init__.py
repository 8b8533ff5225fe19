"""Complete recommendation plans built from the operators."""

__all__ = [
]
