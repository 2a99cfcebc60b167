"""Expression helpers: money, parsing, calendar, ordering and joins."""
