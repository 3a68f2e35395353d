"""Column expressions for identifiers, delivered values, dates and sheet cells."""
