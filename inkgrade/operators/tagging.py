"""Part-of-speech (POS) tagging, and features based on tag and tag bigram counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions import sequences, text
from inkgrade.functions.sql import Sql, is_in, let, literal
from inkgrade.functions.tags import (
    ARTICLES,
    WORD_CLASSES,
    TagPair,
    guess_pos_tag,
    pair_column,
)
from inkgrade.operators.copies import repartition_by_text_size
from inkgrade.operators.lookup import LookupTable, inline_value
from inkgrade.operators.structure import TEXT_METRICS, measure, with_text_parts

TOKEN_KEY = ("text_id", "sent_no", "pos")
ESSAY_COUNT_COLUMNS = ("word_count", "article_count")
WORD_CLASS_FEATURES = (*WORD_CLASSES, "verb_tense_count_percent", "articles_count")

_TOKENS_PER_CHUNK = 512


def _word_class_ratios(n_words: Sql, n_articles: Sql) -> dict[str, Sql]:
    """Build aggregate expressions that compute ``WORD_CLASS_FEATURES`` from an essay's tokens."""
    counts = {
        name: f"count_if({condition})" for name, condition in WORD_CLASSES.items()
    }
    n_verb_forms = f"count(DISTINCT if({WORD_CLASSES['verbs_count']}, tag, NULL))"
    return word_class_ratios_from_counts(counts, n_verb_forms, n_words, n_articles)


def word_class_ratios_from_counts(
    counts: dict[str, Sql], n_verb_forms: Sql, n_words: Sql, n_articles: Sql
) -> dict[str, Sql]:
    """Build the ``WORD_CLASS_FEATURES`` expressions from per-essay counts."""
    return {
        **{name: f"try_divide({count}, {n_words})" for name, count in counts.items()},
        "verb_tense_count_percent": f"try_divide({n_verb_forms}, {n_words})",
        "articles_count": f"try_divide({n_articles}, {counts['nouns_count']})",
    }


def pair_ratios(pairs: Sequence[TagPair]) -> dict[str, Sql]:
    """Build aggregates over ``tag`` and ``next_tag``: the bigram count and each pair's share."""
    ratios = {"number_of_tags": "count(next_tag)"}
    for first, second in pairs:
        count = f"count_if(tag = {literal(first)} AND next_tag = {literal(second)})"
        ratios[pair_column((first, second))] = f"try_divide({count}, count(next_tag))"
    return ratios


def _with_array_ratios(df: DataFrame, pairs: Sequence[TagPair]) -> DataFrame:
    """Replace ``_tags`` (one array per sentence) with word-class ratios and tag-pair shares."""
    bigrams = f"filter({sequences.ngrams('s', 2)}, pair -> {is_in('pair', map(' '.join, pairs))})"
    df = extend(
        df,
        _all="flatten(_tags)",
        _pairs=f"flatten(transform(_tags, s -> {bigrams}))",
        number_of_tags="aggregate(_tags, 0L, (n, s) -> n + greatest(size(s) - 1, 0))",
    )
    tags_by_class = {
        name: f"filter(_all, tag -> {condition})"
        for name, condition in WORD_CLASSES.items()
    }
    counts = {name: f"size({tags})" for name, tags in tags_by_class.items()}
    n_verb_forms = f"size(array_distinct({tags_by_class['verbs_count']}))"
    ratios = word_class_ratios_from_counts(
        counts, n_verb_forms, *map(TEXT_METRICS.get, ESSAY_COUNT_COLUMNS)
    )
    for pair in pairs:
        count = f"size(_pairs) - size(array_remove(_pairs, {literal(' '.join(pair))}))"
        ratios[pair_column(pair)] = f"try_divide({count}, number_of_tags)"
    return extend(df, **ratios).drop("_tags", "_all", "_pairs")


def split_tokens(essays: DataFrame, key: str) -> DataFrame:
    """Return one row per token with ``sent_no`` and ``pos``; an empty essay yields a null token."""
    sentences = (
        f"posexplode_outer({text.sentences(text.ESSAY_TEXT)}) AS (sent_no, sentence)"
    )
    tokens = f"posexplode_outer({text.tokens('sentence')}) AS (pos, tok)"
    return essays.selectExpr(key, sentences).selectExpr(key, "sent_no", tokens)


@dataclass(frozen=True)
class Tagger:
    """POS tagger that tries an exact lexicon match, a lowercase match, then word-shape rules."""

    lexicon: LookupTable

    @classmethod
    def of(cls, tag_lexicon: DataFrame) -> Tagger:
        """Build a tagger from ``word`` and ``tag`` columns.

        If a word has several tags, the alphabetically first is used.
        """
        entries = aggregate(
            tag_lexicon.filter("tag IS NOT NULL"), "word", tag="min(tag)"
        )
        return cls(LookupTable.measured(entries, "word", source=tag_lexicon))

    def tag(
        self, tokens: DataFrame, output_col: str, key: str = "text_id"
    ) -> DataFrame:
        """Add ``output_col`` with the tag of the token ``tok`` at position ``pos``."""
        salt_cols = f"{key}, sent_no, pos"
        df = self.lexicon.attach(tokens, "tok", salt_cols, _as_written="tag")
        fallback_key = "if(_as_written IS NULL, lower(tok), NULL)"
        df = self.lexicon.attach(df, fallback_key, salt_cols, _lowered="tag")
        tag = f"coalesce(_as_written, _lowered, {guess_pos_tag('tok', 'pos')})"
        return select(df, *tokens.columns, **{output_col: tag})

    def tag_essays(self, essays: DataFrame) -> DataFrame:
        """Tokenise the essays and return one row per token with its ``tag``."""
        return self.tag(
            split_tokens(essays, "text_id").filter("pos IS NOT NULL"), "tag"
        )

    def tag_neighbours(
        self, essays: DataFrame, key: str = "text_id", *keep_cols: str
    ) -> DataFrame:
        """Return one row per token with its ``tag`` and the ``next_tag`` in the same sentence."""
        tagged = self._with_tags(repartition_by_text_size(essays, key), key)
        sentences = select(tagged, key, *keep_cols, t="explode_outer(_tags)")
        bigrams = (
            f"inline_outer({sequences.sliding_windows('t', 2)}) AS (tag, next_tag)"
        )
        return sentences.selectExpr(key, *keep_cols, bigrams)

    def with_features(
        self, essays: DataFrame, pairs: Sequence[TagPair], key: str = "text_id"
    ) -> DataFrame:
        """Add the word-class ratios and tag-pair shares, plus the text parts they depend on."""
        return _with_array_ratios(
            with_text_parts(self._with_tags(essays, key), ["words"]), pairs
        )

    def _with_tags(self, essays: DataFrame, key: str) -> DataFrame:
        """Add ``_tags``, with one array of tags per sentence. Each token is tagged once.

        With an ``inline`` lexicon this is a projection. A larger lexicon is joined to the
        exploded tokens, and ``key`` must be unique.
        """
        if self.lexicon.inline:
            lookups = (inline_value("lexicon", form) for form in ("tok", "lower(tok)"))
            tag = f"coalesce({', '.join(lookups)}, {guess_pos_tag('tok', 'pos')})"
            tags = f"transform(sentences, s -> transform({text.tokens('s')}, (tok, pos) -> {tag}))"
            df = with_text_parts(essays, ["sentences"])
            return extend(df, _tags=let("lexicon", self.lexicon.inline, tags))

        tokens = self.tag(split_tokens(essays, key), "tag", key)
        ordered_tags = "array_compact(sort_array(collect_list(struct(pos, tag))).tag)"
        sentences = aggregate(tokens, key, "sent_no", t=ordered_tags)
        tagged = aggregate(
            sentences, key, _tags="sort_array(collect_list(struct(sent_no, t))).t"
        )
        return essays.join(tagged.hint("merge"), key)

    def agreement(self, tagged: DataFrame) -> DataFrame:
        """Compute the confusion matrix of this tagger's output against the existing ``tag``."""
        retagged = self.tag(tagged.filter("tag IS NOT NULL"), "own_tag")
        token_counts = aggregate(retagged, "tag", "own_tag", "tok", n="count(*)")
        confusion = aggregate(
            token_counts, "tag", "own_tag", n="sum(n)", n_distinct="count(*)"
        )
        confusion = extend(confusion, share="n / sum(n) OVER (PARTITION BY tag)")
        return confusion.withColumnRenamed("tag", "given_tag")


def pretagged_features(tagged: DataFrame) -> DataFrame:
    """Compute the word-class ratios from deduplicated, externally tagged tokens."""
    n_words = "count_if(starts_word)"
    ratios = _word_class_ratios(n_words, f"count_if({is_in('tok', ARTICLES)})")
    return aggregate(tagged, "text_id", word_count=n_words, **ratios)


def pretagged_bigrams(tagged: DataFrame) -> DataFrame:
    """Return ``tag`` and ``next_tag`` for adjacent tokens, regardless of input row order.

    Sentences are grouped into bounded chunks, so even a very long one is distributed across
    tasks. Each chunk's first token is also added to the previous chunk. ``collect_set``
    deduplicates rows in the same shuffle. Where there is no pair, ``next_tag`` is null.
    """
    chunk, prev_chunk = (
        f"floor((bigint(pos) - {lag}) / {_TOKENS_PER_CHUNK})" for lag in (0, 1)
    )
    chunked_tokens = extend(
        select(tagged, *TOKEN_KEY, "tag"),
        stretch=f"explode(array_distinct(array({chunk}, {prev_chunk})))",
    )
    ordered_tags = "sort_array(collect_set(if(tag IS NULL, NULL, struct(pos, tag))))"
    chunks = aggregate(chunked_tokens, "text_id", "sent_no", "stretch", t=ordered_tags)
    pairs = f"""transform({sequences.tail("t")}, (later, i) -> named_struct(
        'tag', t[i].tag, 'next_tag', if(later.pos - 1 = t[i].pos, later.tag, NULL)))"""
    return chunks.selectExpr("text_id", f"inline_outer({pairs})")


def tag_pair_shares(bigrams: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute each tag pair's count ``n`` per essay and its ``share`` of that essay's pairs."""
    pairs = bigrams.filter("next_tag IS NOT NULL")
    pairs = select(pairs, "text_id", *keep_cols, first_tag="tag", second_tag="next_tag")
    passthrough = {name: f"first({name})" for name in keep_cols}
    counts = aggregate(
        pairs, "text_id", "first_tag", "second_tag", **passthrough, n="count(*)"
    )
    return extend(counts, share="n / sum(n) OVER (PARTITION BY text_id)")
