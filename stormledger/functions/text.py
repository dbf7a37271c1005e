"""Expressions for handling blank values and fingerprinting long strings."""

_DIGEST_BYTES = 32


def is_blank(text: str) -> str:
    """Check whether the string is null, or is empty or ``'NULL'`` after trimming spaces."""
    return f"({text} IS NULL OR trim({text}) IN ('', 'NULL'))"


def blank_to_null(text: str) -> str:
    """Replace blank strings with null, leaving other values unchanged."""
    return f"IF({is_blank(text)}, NULL, {text})"


def fingerprint(text: str) -> str:
    """Compute a fingerprint of at most 32 bytes to shuffle or broadcast instead of the full string.

    Short strings are cast to binary and long strings are hashed with SHA-256. The two forms differ
    in length, so they cannot collide with each other.
    """
    return (
        f"IF(octet_length({text}) < {_DIGEST_BYTES}, "
        f"CAST({text} AS binary), unhex(sha2({text}, 256)))"
    )
