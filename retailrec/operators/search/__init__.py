"""Exact similarity search over sparse vectors, used for nearest neighbours and item scoring."""
