"""Column expressions. All run in the JVM except for one title normalization step."""
