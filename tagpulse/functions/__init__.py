"""Column-level helpers: JSON codec, time parsing and formatting, tag forms."""
