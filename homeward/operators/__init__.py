"""DataFrame transformations. Edge tables have the columns ``src``, ``dst`` and ``weight``."""
