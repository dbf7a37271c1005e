"""Helpers for building SQL expression strings."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as a SQL literal, escaping ``${name}`` to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def is_in(value: str, candidates: Iterable[str]) -> str:
    """Check whether the value exactly equals one of the candidates; null for a null value."""
    in_list = ", ".join(map(literal, candidates))
    return f"({value} IN ({in_list}))" if in_list else "false"


def matches(value: str, pattern: str) -> str:
    """Check whether the entire value matches a regex, which must not contain single quotes."""
    return rf"({value} RLIKE r'\A(?:{pattern})\z')"


def isolate_codegen(expression: str) -> str:
    """Wrap an expression so that codegen evaluates it in a separate method, with the same result.

    Whole-stage codegen fuses a stage into one Java method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Several parsers in one projection exceed that limit and run at half speed.
    Repeating the expression triggers subexpression elimination, which evaluates it once in its own
    method.
    """
    return f"least({expression}, {expression})"
