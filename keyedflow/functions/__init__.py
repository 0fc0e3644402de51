"""Column-expression building blocks: parsing, rendering, tokens, ordering."""
