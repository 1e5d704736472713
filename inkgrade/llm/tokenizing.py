"""Tokenization with a Hugging Face ``tokenizers`` file.

Throughout this subpackage, ``ids`` columns are binary with four little-endian bytes per id, so
Spark handles them as single values and ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)`` is zero-copy.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from inkgrade.llm import ragged, tables
from inkgrade.llm.workers import WorkerSingleton, WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_WHITESPACE_CODE_POINT = 0x3000
_PLAIN_WORD = re.compile(" ?[A-ZÀ-ÖØ-Þ]?[a-zß-öø-ÿ]+")
_PROBE_TEXT = "It's one,  two.\n\nÉté 12, x.\t'll ?!\nend.  a.b \n c "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """Return the largest token id in a ``tokenizers`` file plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCachingTokenizer:
    """Produces the same ids as ``tokenizers``, but encodes each distinct word once and caches it.

    Texts are split at the start of whitespace and between a letter and a period or comma, where
    regex-based pre-tokenizers also split. Those never split a plain Latin word, so such words are
    passed directly to the tokenizer's model. If word-level encoding gives different ids on a probe
    text, this class falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._cache = WordCache()

        # Lookup table indexed by a text's last two bytes: whether it may end in whitespace.
        self._ends_space = np.zeros((256, 256), bool)
        for code in map(
            str.encode,
            filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))),
        ):
            self._ends_space[code[-2] if len(code) > 1 else slice(None), code[-1]] = (
                True
            )
        self._spelling = {code: self._piece(chr(code)) for code in range(256)}
        self._spelling[ord(" ")] = self._piece(" a").removesuffix(self._piece("a"))

        added_tokens = (
            token.content for token in self._library.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens, "end"])
        self._wordwise = self._by_word(pa.array([probe]))[0].as_py() == self._ask(probe)

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, ending each text with ``eos_id`` if set."""
        if self._wordwise:
            encoded = self._by_word(texts)
        else:
            encoded = pa.array(map(self._ask, texts.to_pylist()), pa.binary())
        data, offsets = ragged.flatten_bytes(encoded)
        offsets //= TOKEN_ID_DTYPE.itemsize
        if eos_id is None:
            return data.view(TOKEN_ID_DTYPE), offsets
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))

    def _ask(self, text: str) -> bytes:
        (encoding,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        return _ids_to_bytes(encoding.ids)

    def _piece(self, text: str) -> str:
        """Return the text after normalization and pre-tokenization."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN_WORD.fullmatch(text):
            ids = _ids_to_bytes(
                [t.id for t in self._model.tokenize(text.translate(self._spelling))]
            )
        else:
            ids = self._ask(text)
        self._cache.remember(word, ids)
        return ids

    def _by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = pc.dictionary_encode(ragged.to_binary_array(data, boundaries))
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = map(self._cache.get, distinct_words)
        ids = [
            self._learn(word) if cached is None else cached
            for word, cached in zip(distinct_words, cached_ids)
        ]
        ids_per_word = pa.array(ids, pa.large_binary()).take(words.indices)
        return ragged.concat_by_offsets(
            ids_per_word, np.searchsorted(boundaries, offsets)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        follows_space = self._ends_space[
            data.take(spaces - 2, mode="clip"), data[spaces - 1]
        ]
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_lower = data[punctuation - 1] | 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~follows_space]] = True
        is_boundary[
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
        ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def create_worker_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton:
    """Create a per-worker ``WordCachingTokenizer``. Only the driver needs access to the file."""
    return WorkerSingleton(
        spark, WordCachingTokenizer, Path(path).read_text(encoding="utf-8")
    )


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``, the token ids of its full text plus ``eos_id``.

    No other special tokens are added, and a null text is treated as empty.
    """
    tokenizer = create_worker_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches(batches):
            ids = ragged.to_binary_array(*tokenizer.get().encode(batch["text"], eos_id))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return tables.texts(docs).mapInArrow(encode_batches, "doc_id bigint, ids binary")
