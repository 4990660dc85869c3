"""Column expressions used by the operators. Everything here stays JVM-side unless a
docstring says otherwise."""
