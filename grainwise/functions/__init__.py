"""Column expressions: calendars, masks, stand-in rules, text cleanup, formats."""
