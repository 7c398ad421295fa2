"""Helpers that make Spark evaluate an expensive SQL expression only once per row."""

from __future__ import annotations


def bind_variable(name: str, expr: str, body: str) -> str:
    """Evaluate ``expr`` once and bind the result to ``name`` within ``body``."""
    return f"transform(array({expr}), {name} -> {body})[0]"


def evaluate_once(expr: str) -> str:
    """Wrap an expression so that downstream filters do not recompute it. Use at most once per ``select``.

    Predicate pushdown inlines a projected expression at every reference, which multiplies the work along
    a chain of transformations. Spark never pushes a filter below the generator that produces its column.
    """
    return f"explode(array({expr}))"
