"""Column expressions: object keys, surrogate keys, capture times, payload decoding."""
