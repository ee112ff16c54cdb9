"""Column-to-Column helpers; all are built-in Spark expressions that run inside whole-stage codegen."""
