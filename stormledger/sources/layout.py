"""Naming convention and column order for a source's yearly files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from stormledger.schemas import SOURCE_COLUMNS

_DIGIT = "[0-9]"


@dataclass(frozen=True)
class FileLayout:
    """Layout of files named ``<prefix><feed>_d<year>_c<yyyymmdd>.csv``, with a numeric feed ID.

    The header lists ``columns`` in upper case. A file with a later date stamp is a full revision
    of the data for that feed and year.
    """

    prefix: str = "details_f"
    columns: Sequence[str] = SOURCE_COLUMNS

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_.-]*", self.prefix):
            raise ValueError(f"not the start of a plain file name: {self.prefix!r}")
        if sorted(self.columns) != sorted(SOURCE_COLUMNS):
            raise ValueError("columns must be the source columns, in any order")

    @property
    def header(self) -> str:
        return ",".join(self.columns).upper()

    @property
    def name_pattern(self) -> str:
        """File name regex with capture groups for the feed, year and date stamp."""
        return rf"{re.escape(self.prefix)}({_DIGIT}+)_d({_DIGIT}{{4}})_c({_DIGIT}{{8}})\.csv"


DEFAULT_LAYOUT = FileLayout()
