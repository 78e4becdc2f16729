"""Tokenizer files, which are read where the job starts and handed to its tasks."""

import os
from pathlib import Path

from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a file in `folder`, by default the one that the environment variable `TOKENIZER_DIR` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition. It neither pads nor truncates, and keeps to its task's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer
