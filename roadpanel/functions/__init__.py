"""Column expressions for text cells, dates, rates and CSV text. All run inside the JVM."""
