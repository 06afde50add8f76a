"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a vocabulary file from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.

    Operators take the file contents and ship them with their tasks, so only the driver needs the file.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir, name).read_bytes()
