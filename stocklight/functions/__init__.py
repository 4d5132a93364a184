"""Column expressions for codes, quantities, service dates and the calendar. All of them run in the JVM."""
