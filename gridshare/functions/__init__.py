"""Column-expression helpers: classification rules, team codes and labels.

Everything here builds native Spark ``Column`` expressions, so the work stays
inside whole-stage code generation; no Python runs per row.
"""
