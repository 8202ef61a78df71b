"""Column expressions: text, markup, calendar, parsing, ratios and issue terms."""
