"""Column expressions: message decoding, time handling, Jalali dates, text."""
