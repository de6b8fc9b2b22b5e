"""Column expressions: each takes and returns pyspark Columns, so they stay
inside whole-stage codegen wherever they are used."""
