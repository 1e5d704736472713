"""A common interface to ``tokenizers`` and ``sentencepiece`` tokenizer files."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path
from typing import ClassVar

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from inkgrade.llm import ragged
from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE, WordCachingTokenizer

# A byte-level vocabulary maps these bytes to the characters with the same code point, and the
# remaining bytes, in order, to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SENTENCEPIECE_SPACE = "▁"


class SentencePieceTokenizer:
    """A SentencePiece model with the same batch encoding interface as ``WordCachingTokenizer``."""

    def __init__(self, model_proto: bytes):
        self._library = SentencePieceProcessor(model_proto=model_proto)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        rows = [
            np.array(self._library.encode(text), TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *rows]
        ), ragged.lengths_to_offsets(list(map(len, rows)))


@dataclass(frozen=True)
class _VocabularyFile:
    content: bytes

    library: ClassVar[str]

    @property
    def version(self) -> str:
        """A digest of the file content and the installed library version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()


class JsonVocabulary(_VocabularyFile):
    """A ``.json`` file for the ``tokenizers`` library."""

    library = "tokenizers"

    def tokenizer(self) -> WordCachingTokenizer:
        return WordCachingTokenizer(self.content.decode())

    def without_special_tokens(self) -> JsonVocabulary:
        """Return a copy that treats special token strings as plain text."""
        config = json.loads(self.content)
        regular_tokens = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        return JsonVocabulary(
            json.dumps(config | {"added_tokens": regular_tokens}).encode()
        )

    def token_bytes(self) -> list[bytes]:
        """Return the bytes for each token id. Requires a lossless byte-level vocabulary."""
        config = json.loads(self.content)
        if (config["decoder"] or {}).get("type") != "ByteLevel" or config["normalizer"]:
            raise ValueError("the tokens of this vocabulary do not spell out the text")
        remapped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin1 = dict(enumerate(remapped_bytes, start=0x100))
        bytes_by_id = {
            token_id: token.translate(to_latin1).encode("latin-1", "replace")
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]


class SentencePieceVocabulary(_VocabularyFile):
    """A ``.model`` file for the ``sentencepiece`` library."""

    library = "sentencepiece"

    def tokenizer(self) -> SentencePieceTokenizer:
        return SentencePieceTokenizer(self.content)

    def without_special_tokens(self) -> SentencePieceVocabulary:
        """Return ``self``, since SentencePiece never matches control tokens in input text."""
        return self

    def token_bytes(self) -> list[bytes]:
        """Return the bytes for each token id. A piece such as ``<0x0A>`` is a single byte."""
        model = SentencePieceProcessor(model_proto=self.content)
        pieces = model.id_to_piece(list(range(len(model))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]


Vocabulary = JsonVocabulary | SentencePieceVocabulary


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary based on its file extension. The file is only needed on the driver."""
    class_by_suffix = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
    return class_by_suffix[Path(path).suffix](Path(path).read_bytes())
