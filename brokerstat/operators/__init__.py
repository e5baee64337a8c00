"""DataFrame -> DataFrame building blocks that compose with ``df.transform``."""
