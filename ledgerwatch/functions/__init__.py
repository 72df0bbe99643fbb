"""Column expressions shared by operators: JSON decoding and encoding, text formats, hashing."""
