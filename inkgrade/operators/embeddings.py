"""Essay embeddings: token vector encoding, pooling and normalisation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions import numbers, text
from inkgrade.functions.sql import Sql, array, column, literal_array
from inkgrade.operators.lookup import CHECKSUM_SQL, TABLE_BYTES_SQL, LookupTable
from inkgrade.sources.schemas import EMBEDDING_WIDTH

MAX_TOKENS = 1260


class Encoder(Protocol):
    """Interface for encoding texts as unit-length vectors."""

    @property
    def name(self) -> str:
        """Identifier used as a cache key; must change whenever the output vectors would."""

    def encode(self, essays: DataFrame, *keys: str) -> DataFrame:
        """Replace ``full_text`` with ``n_tokens`` and ``embedding`` in rows unique by ``keys``."""


def _mean_vector(vector: Sql, width: int) -> Sql:
    """Build an aggregate expression for the element-wise mean, or zeros if there are no vectors.

    Plain sums allow partial aggregation before the shuffle.
    """
    sums = array(f"sum({vector}[{i}])" for i in range(width))
    return (
        f"transform({sums}, total -> coalesce(try_divide(total, count({vector})), 0D))"
    )


@dataclass(frozen=True)
class VocabularyEncoder:
    """Encodes a text as the mean of static token vectors, using only a join and an aggregation."""

    name: str
    pieces: LookupTable
    unknown: tuple[float, ...]
    max_len: int

    @classmethod
    def of(
        cls,
        encoder_vocab: DataFrame,
        max_len: int = MAX_TOKENS,
        width: int = EMBEDDING_WIDTH,
    ) -> VocabularyEncoder:
        """Build an encoder from a ``piece``/``vec`` table, treating invalid entries as unknown."""
        if max_len < 2:
            raise ValueError("max_len must leave room for the two markers")
        valid_vocab = encoder_vocab.filter(numbers.is_valid_vector("vec", width))
        unknown_vec = "first(vec) FILTER (WHERE piece = '[UNK]')"
        stats = aggregate(
            valid_vocab,
            n_bytes=TABLE_BYTES_SQL,
            checksum=CHECKSUM_SQL,
            unknown=unknown_vec,
        ).first()
        return cls(
            name=f"vocabulary-{stats.checksum[:16]}-{max_len}",
            pieces=LookupTable(valid_vocab, "piece", stats.n_bytes),
            unknown=tuple(stats.unknown or [0.0] * width),
            max_len=max_len,
        )

    def encode(self, essays: DataFrame, *keys: str) -> DataFrame:
        keys = keys or ("text_id",)
        passthrough_cols = [name for name in essays.columns if name != "full_text"]
        tokens = (
            f"slice({text.tokens(f'lower({text.ESSAY_TEXT})')}, 1, {self.max_len - 2})"
        )
        pieces = f"explode(concat(array('[CLS]'), {tokens}, array('[SEP]')))"
        token_vectors = self.pieces.attach(
            select(essays, *passthrough_cols, piece=pieces),
            "piece",
            ", ".join(keys),
            known="vec",
        )
        unknown_vec = f"CAST({literal_array(self.unknown)} AS ARRAY<FLOAT>)"
        pooled = aggregate(
            extend(token_vectors, vec=f"coalesce(known, {unknown_vec})"),
            *keys,
            **{
                name: f"first({column(name)})"
                for name in passthrough_cols
                if name not in keys
            },
            n_tokens="int(count(*))",
            pooled=_mean_vector("vec", len(self.unknown)),
        )
        return select(
            pooled,
            *passthrough_cols,
            "n_tokens",
            embedding=numbers.unit_vector("pooled"),
        )


def masked_mean_pool(token_states: DataFrame, width: int) -> DataFrame:
    """Mean-pool each text's non-padding token vectors, returning the raw and normalised means.

    Padding and invalid vectors are set to null first, so they collapse to one row per text before
    the deduplication shuffle.
    """
    is_valid = f"mask = 1 AND {numbers.is_valid_vector('vec', width)}"
    states = select(token_states, "text_id", "pos", vec=f"if({is_valid}, vec, NULL)")
    states = extend(states, pos="if(vec IS NULL, NULL, pos)").dropDuplicates(
        ["text_id", "pos"]
    )
    pooled = aggregate(
        states, "text_id", n_tokens="count(vec)", pooled=_mean_vector("vec", width)
    )
    return extend(pooled, embedding=numbers.unit_vector("pooled"))


def filter_valid_embeddings(df: DataFrame, width: int) -> DataFrame:
    """Keep the rows whose ``embedding`` has ``width`` finite values."""
    return df.filter(numbers.is_valid_vector("embedding", width))


def normalise(df: DataFrame) -> DataFrame:
    """Scale ``embedding`` to unit length and store its original length as ``norm``."""
    return extend(
        df, norm=numbers.norm("embedding"), embedding=numbers.unit_vector("embedding")
    )
