"""Column expressions: UTF-8 decoding, change-event JSON access, time and path helpers, text forms."""
