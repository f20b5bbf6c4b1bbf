"""Column expressions for names, dates, numbers and technology areas, all evaluated in the JVM."""
