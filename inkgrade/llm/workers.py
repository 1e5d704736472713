"""State cached in Python workers across tasks. Losing it affects performance, never results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


class WorkerSingleton:
    """An object built lazily, once per worker, from the broadcast content of a vocabulary file."""

    def __init__(self, spark: SparkSession, factory: Callable, content: object):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"content": content})

    def get(self):
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]


class WordCache(dict):
    """A cache of token ids by word, with limits on entry count and word length."""

    max_words = 500_000
    max_word_length = 32

    def remember(self, word: str | bytes, token_ids: bytes) -> None:
        """Cache a word. When full, evict the newest entries, as frequent words tend to come first."""
        if len(word) > self.max_word_length:
            return
        if len(self) >= self.max_words:
            for _ in range(1 + self.max_words // 8):
                self.popitem()
        self[word] = token_ids
