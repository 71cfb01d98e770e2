"""Column expressions. All use Spark SQL built-ins, so they run within whole-stage codegen."""
