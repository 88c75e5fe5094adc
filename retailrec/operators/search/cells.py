"""Sparse vector representation used by the search.

A vector is a set of *cells*: rows with its ``id``, a non-negative integer ``key``, an integer
``value``, the vector's ``scale``, and ``height``, the number of items with the key. A match scores

    dot product / sqrt(query's scale x item's scale)

in integer billionths. With squared norms as scales, this is the cosine similarity. Dot products are
summed in 64-bit integers, which is exact in any order, so results do not depend on partitioning.
"""

CELL_COLUMNS = ("id", "key", "value", "scale", "height")

# A query cell with this value excludes every item that has the cell's key.
EXCLUSION_MARKER = -1

# Number of items packed into one row of a posting list.
PAGE_SIZE = 256
