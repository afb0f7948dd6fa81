"""Column expressions. All are made of built-in functions and run in the JVM."""
