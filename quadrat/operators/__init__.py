"""DataFrame transformations.

The operators share these column names:

* points have ``point_id``, ``x`` and ``y``, plus ``ts`` for temporal operations;
* shapes have ``shape_id`` and the bounding box ``min_x``, ``min_y``, ``max_x``, ``max_y``;
* space-time cells have the indices ``cx``, ``cy``, ``cz`` and the count ``n``.

Coordinates are finite doubles and ids are unique longs, as produced by the readers.
"""
