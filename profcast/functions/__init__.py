"""Column expressions: cleaning, date parsing and text rendering (all JVM-side)."""
