"""Where the tests find the table folders."""

from __future__ import annotations

import os
from pathlib import Path


def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])
