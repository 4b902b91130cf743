"""Storage-agnostic DataFrame transformations. The jobs handle all reads and writes."""
