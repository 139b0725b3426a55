"""A common interface to sentencepiece, tokenizers and tiktoken vocabulary files."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, lru_cache
from importlib import metadata
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

Encoder = Callable[[str], Sequence[int]]

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers", ".tiktoken": "tiktoken"}
# Pre-tokenization pattern for byte-level BPE, which tiktoken rank files don't include.
# Whitespace is matched in bounded chunks because a very long run would overflow the regex engine's stack.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"""


@lru_cache(maxsize=4)
def _load_encoder(library: str, vocabulary: bytes) -> tuple[Encoder, int]:
    """Return the encoder and its vocabulary size, cached per process."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return processor.encode, processor.vocab_size()
    if library == "tokenizers":
        model = tokenizers.Tokenizer.from_buffer(vocabulary)
        model.no_truncation()
        model.no_padding()
        return (
            lambda text: model.encode(text, add_special_tokens=False).ids,
            model.get_vocab_size(),
        )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_to_numpy, encoding.n_vocab


@dataclass(frozen=True, repr=False)
class Tokenizer:
    """A tokenizer that is serialized with its vocabulary, so executors don't need a local copy of the file."""

    library: str
    vocabulary: bytes

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Load a `.model`, `.json` or `.tiktoken` file from `directory`, which defaults to `TOKENIZER_DIR`."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"Expected a tokenizer file ending in one of {', '.join(_LIBRARIES)}, not {filename}."
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    def __reduce__(self) -> tuple:
        return Tokenizer, astuple(self)

    @cached_property
    def _opened(self) -> tuple[Encoder, int]:
        return _load_encoder(self.library, self.vocabulary)

    @property
    def version(self) -> str:
        """A hash of the inputs that determine tokenization: the library, its version and the vocabulary."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.vocabulary).hexdigest()

    @property
    def id_bytes(self) -> int:
        """The size in bytes of an unsigned integer that can hold any token id."""
        return 2 if self._opened[1] <= 1 << 16 else 4

    def encode(self, text: str) -> Sequence[int]:
        """Encode `text` as token ids, without BOS/EOS tokens, truncation or padding."""
        return self._opened[0](text)
