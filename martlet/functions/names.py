"""Column-name normalization shared by DataFrame renames and file headers."""

from __future__ import annotations

import re

_SEPARATORS = re.compile(r"[ .]")


def normalized_name(name: str) -> str:
    """Trimmed, lower-cased name with each space and dot turned into ``_``."""
    return _SEPARATORS.sub("_", name.strip().lower())
