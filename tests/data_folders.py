"""Where the tests find their tables."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """The folder ``scale`` (sf0.001, sf0.01 or sf0.1) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
