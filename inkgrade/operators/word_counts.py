"""Token-level counts for the text features, vectorized with ``word_batches``.

Spark splits the text into sentences and paragraphs first, then derives features from the counts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend
from inkgrade.functions import text
from inkgrade.functions.sequences import MTLD_THRESHOLD
from inkgrade.functions.tags import (
    ARTICLES,
    SUFFIX_TAGS,
    WORD_CLASSES,
    TagPair,
    pair_column,
)
from inkgrade.operators.phrase_index import match_count
from inkgrade.operators.phrases import OVERUSE_THRESHOLD, PhraseLists
from inkgrade.operators.spelling import ALWAYS_MISSPELT, Dictionary
from inkgrade.operators.structure import (
    MIN_PARAGRAPH_SENTENCES,
    MIN_PARAGRAPH_WORDS,
    with_text_parts,
)
from inkgrade.operators.tagging import (
    Tagger,
    tag_pair_shares,
    word_class_ratios_from_counts,
)
from inkgrade.operators.word_batches import (
    EncodedStrings,
    JvmCompatiblePatterns,
    apply_in_batches,
    is_large_corpus,
    patterns_of,
    count_by_group,
)

_STRIP_PUNCTUATION_TABLE = str.maketrans("", "", text.PUNCTUATION_CHARS)

_WORD_COUNTS_SCHEMA = """n bigint, n_distinct bigint, n_chars bigint, n_bigrams bigint, n_articles bigint,
    n_stop bigint, n_connectives bigint, n_phrases bigint, n_checked bigint, n_misspelt bigint,
    n_marks bigint, diversity double, similarity double, n_paragraphs bigint, n_short bigint,
    n_ends bigint"""
_TAG_COUNTS_SCHEMA = """kinds array<string>, counts array<bigint>, n_pairs bigint, pairs array<bigint>,
    n_lowercase_starts bigint"""


def _is_number(word: str) -> bool:
    return word.isascii() and word.isdigit()


def _words_per_factor(
    bounds: np.ndarray, seen: np.ndarray, next_seen: np.ndarray
) -> np.ndarray:
    """Compute MTLD in one direction, visiting only repeated words as ``sequences.mtld`` does.

    ``bounds`` holds the essay offsets. The word at ``seen[i]`` next occurs at ``next_seen[i]``.
    """
    repeats = np.sort(next_seen << 32 | seen)
    repeat_ranges = pairwise((repeats >> 32).searchsorted(bounds).tolist())
    positions = (repeats >> 32).tolist()
    prev_positions = (repeats & 0xFFFFFFFF).tolist()
    results = []
    for (start, end), (low, high) in zip(
        pairwise(bounds.tolist()), repeat_ranges, strict=True
    ):
        length = end - start
        full_factors = 0
        n_repeats = 0
        for pos, prev_pos in zip(
            positions[low:high], prev_positions[low:high], strict=True
        ):
            if prev_pos >= start:
                n_repeats = n_repeats + 1
                n_tokens = pos - start + 1
                if (n_tokens - n_repeats) / n_tokens <= MTLD_THRESHOLD:
                    full_factors = full_factors + 1
                    start = pos + 1
                    n_repeats = 0
        factors = full_factors + (
            n_repeats and n_repeats / (end - start) / (1 - MTLD_THRESHOLD)
        )
        results.append(length / (factors or 1))
    return np.array(results, float)


def _mtld(words: EncodedStrings) -> np.ndarray:
    n = len(words.id)
    sorted_keys = np.sort(words.id.astype(np.int64) << 32 | np.arange(n))
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (
        np.diff(words.essay.take(positions)) == 0
    )
    seen = positions[:-1][is_repeat]
    next_seen = positions[1:][is_repeat]
    bounds = words.essay.searchsorted(np.arange(words.n_essays + 1))
    backward = _words_per_factor(n - bounds[::-1], n - 1 - next_seen, n - 1 - seen)[
        ::-1
    ]
    return (_words_per_factor(bounds, seen, next_seen) + backward) / 2


def _mean_neighbour_cosine(terms: EncodedStrings) -> np.ndarray:
    segment_ids, term_ids, tf = count_by_group(terms.piece, terms.id)
    keys = segment_ids * len(terms.forms) + term_ids
    n_segments = len(terms.essay_of)
    next_idx = keys.searchsorted(keys + len(terms.forms)).clip(max=len(keys) - 1)
    dots = np.bincount(
        segment_ids,
        tf * tf[next_idx] * (keys[next_idx] == keys + len(terms.forms)),
        n_segments,
    )
    squared_norms = np.bincount(segment_ids, tf * tf, n_segments)
    pair_starts = np.flatnonzero(np.diff(terms.essay_of) == 0)
    cosines = dots[pair_starts] / np.sqrt(
        squared_norms[pair_starts] * squared_norms[pair_starts + 1]
    ).clip(1)
    essay_ids = terms.essay_of[pair_starts]
    return np.bincount(essay_ids, cosines, terms.n_essays) / terms.count(
        essay_ids
    ).clip(1)


def _count_distinct_phrases(
    words: EncodedStrings, n: int, phrases: frozenset[str]
) -> np.ndarray:
    vocab = {word for phrase in phrases for word in phrase.split(" ")}
    positions = np.flatnonzero(words.each(vocab.__contains__) > 0)
    words = replace(words, id=words.id[positions], piece=words.piece[positions])
    essay_ids = words.essay
    n_skipped = positions - np.arange(len(positions))
    starts, ngram_ids = words.runs(n, essay_ids + n_skipped)
    ngrams = words.spelled(n, starts, ngram_ids).to_numpy(zero_copy_only=False)
    is_match = np.fromiter(map(phrases.__contains__, ngrams), bool)[ngram_ids]
    return words.count(
        count_by_group(essay_ids[starts[is_match]], ngram_ids[is_match])[0]
    )


def _count_paragraphs(words: EncodedStrings) -> dict:
    """Count paragraphs, short paragraphs and runs of sentence-ending punctuation per essay.

    Paragraphs with fewer than ``MIN_PARAGRAPH_WORDS`` words are ignored.
    """
    find_end_marks = re.compile(text.END_MARKS_PATTERN).findall
    n_segments = len(words.essay_of)
    is_valid = np.bincount(words.piece, minlength=n_segments) >= MIN_PARAGRAPH_WORDS
    end_counts = np.bincount(
        words.piece, words.each(lambda word: len(find_end_marks(word))), n_segments
    )[is_valid]
    essay_ids = words.essay_of[is_valid]
    return {
        "n_paragraphs": words.count(essay_ids),
        "n_short": words.count(essay_ids[end_counts < MIN_PARAGRAPH_SENTENCES]),
        "n_ends": np.bincount(essay_ids, end_counts, words.n_essays).astype(np.int64),
    }


def _count_lowercase_starts(
    patterns: JvmCompatiblePatterns, runs: EncodedStrings
) -> np.ndarray:
    starts_lower_case = patterns[r"[\p{Ll}]"].match
    starts = np.flatnonzero(np.diff(runs.piece, prepend=-1))
    first_token_ids, inverse = np.unique_inverse(runs.id[starts])
    is_lower = np.array(
        [bool(starts_lower_case(runs.forms[i])) for i in first_token_ids.tolist()], bool
    )
    return runs.count(runs.essay_of[runs.piece[starts[is_lower[inverse]]]])


def _count_words(
    patterns: JvmCompatiblePatterns,
    lists: dict,
    known: frozenset[str],
    tries_lower_case: bool,
    runs: EncodedStrings,
) -> dict:
    def is_misspelt(word: str) -> bool:
        is_known = word in known or (tries_lower_case and word.lower() in known)
        return word in ALWAYS_MISSPELT or not (is_known or _is_number(word))

    find_terms = patterns[f"{text.WORD_CHARACTER}+"].findall
    find_phrase_tokens = patterns[text.PHRASE_TOKEN_PATTERN].findall
    words = runs.cut(patterns[text.WORD_PATTERN].findall)
    terms = words.cut(lambda word: find_terms(word.lower()))
    phrase_tokens = words.cut(
        lambda word: list(map(str.lower, find_phrase_tokens(word)))
    )
    stripped_words = words.cut(
        lambda word: (
            [stripped] if (stripped := word.translate(_STRIP_PUNCTUATION_TABLE)) else []
        )
    )
    connectives = words.cut(
        lambda word: [word.lower()] if word.lower() in lists["connective"] else []
    )
    connective_essay_ids, _, connective_counts = count_by_group(
        connectives.essay, connectives.id
    )
    essay_ids, n_chars = words.essay, words.total(len)
    starts, bigram_ids = words.runs(2, essay_ids)
    return {
        "n": words.count(essay_ids),
        "n_distinct": words.count(count_by_group(essay_ids, words.id)[0]),
        "n_chars": n_chars,
        "n_bigrams": words.count(count_by_group(essay_ids[starts], bigram_ids)[0]),
        "n_articles": words.total(ARTICLES.__contains__),
        "n_stop": words.total(lists["stopword"].__contains__),
        "n_connectives": words.count(
            connective_essay_ids[connective_counts < OVERUSE_THRESHOLD]
        ),
        "n_phrases": _count_distinct_phrases(phrase_tokens, 2, lists["two_word"])
        + _count_distinct_phrases(phrase_tokens, 3, lists["three_word"]),
        "n_checked": stripped_words.count(stripped_words.essay),
        "n_misspelt": stripped_words.total(is_misspelt),
        "n_marks": n_chars - stripped_words.total(len),
        "diversity": _mtld(terms),
        "similarity": _mean_neighbour_cosine(
            terms.cut(lambda word: [word] * (len(word) > 1))
        ),
        **_count_paragraphs(words),
    }


def _tag_tokens(
    patterns: JvmCompatiblePatterns, lexicon: dict[str, str], runs: EncodedStrings
) -> EncodedStrings:
    is_word = patterns[text.WORD_CHARACTER].search
    is_capitalised = patterns[r"[\p{Lu}]"].match

    def get_candidate_tags(token: str) -> list[str]:
        """Return the token's tag at the start of a sentence, then its tag at any other position."""
        lower = token.lower()
        if (lexicon_tag := lexicon.get(token, lexicon.get(lower))) is not None:
            return [lexicon_tag] * 2
        if not is_word(token) or _is_number(token):
            return ["CD" if _is_number(token) else token] * 2
        suffix_tag = next(
            (tag for suffix, tag in SUFFIX_TAGS.items() if lower.endswith(suffix)), "NN"
        )
        return [suffix_tag, "NNP" if is_capitalised(token) else suffix_tag]

    tokens = runs.cut(patterns[text.TOKEN_PATTERN].findall)
    vocab_ids = np.arange(len(tokens.forms))
    candidates = replace(tokens, id=vocab_ids, piece=vocab_ids).cut(get_candidate_tags)
    tag_ids = candidates.id.take(
        2 * tokens.id + (np.diff(tokens.piece, prepend=-1) == 0)
    )
    return EncodedStrings(
        candidates.forms, tag_ids, tokens.piece, runs.essay_of, runs.n_essays
    )


def _compute_pair_shares(
    patterns: JvmCompatiblePatterns, lexicon: dict[str, str], runs: EncodedStrings
) -> dict:
    tags = _tag_tokens(patterns, lexicon, runs)
    starts, pair_ids = tags.runs(2, tags.piece)
    essay_ids = tags.essay[starts]
    group_essay_ids, group_pair_ids, counts = count_by_group(essay_ids, pair_ids)
    offsets = group_essay_ids.searchsorted(np.arange(tags.n_essays + 1)).astype(
        np.int32
    )
    return {
        "names": pa.ListArray.from_arrays(
            offsets, tags.spelled(2, starts, pair_ids).take(group_pair_ids)
        ),
        "shares": pa.ListArray.from_arrays(
            offsets, counts / tags.count(essay_ids)[group_essay_ids]
        ),
    }


def _count_tags(
    patterns: JvmCompatiblePatterns,
    lexicon: dict[str, str],
    pairs: Sequence[TagPair],
    runs: EncodedStrings,
) -> dict:
    tags = _tag_tokens(patterns, lexicon, runs)
    group_essay_ids, group_tag_ids, counts = count_by_group(tags.essay, tags.id)
    starts, pair_ids = tags.runs(2, tags.piece)
    essay_ids = tags.essay[starts]
    row_idx = np.arange(tags.n_essays + 1, dtype=np.int32)
    observed_pairs = tags.spelled(2, starts, pair_ids).to_numpy(zero_copy_only=False)
    names = list(map(" ".join, pairs))
    width = len(pairs) + 1
    column_by_name = {name: i for i, name in enumerate(names)}
    column_idx = np.fromiter(
        (column_by_name.get(name, len(pairs)) for name in observed_pairs), np.int64
    )
    pair_counts = np.bincount(
        essay_ids * width + column_idx.take(pair_ids), minlength=tags.n_essays * width
    )
    pair_counts = pair_counts.reshape(-1, width)[
        :, [column_by_name[name] for name in names]
    ]
    offsets = group_essay_ids.searchsorted(row_idx).astype(np.int32)
    return {
        "kinds": pa.ListArray.from_arrays(
            offsets, pa.array(tags.forms, pa.string()).take(group_tag_ids)
        ),
        "counts": pa.ListArray.from_arrays(offsets, counts),
        "n_pairs": tags.count(essay_ids),
        "pairs": pa.ListArray.from_arrays(row_idx * len(pairs), pair_counts.ravel()),
        "n_lowercase_starts": _count_lowercase_starts(patterns, runs),
    }


def with_word_features(
    essays: DataFrame, phrases: PhraseLists, dictionary: Dictionary
) -> DataFrame:
    """Add word, paragraph, spelling and phrase-list features; both lookups must be ``inline``."""
    lists = {name: frozenset(entries) for name, entries in phrases.inline.items()}
    spelling_args = frozenset(dictionary.known.entries), dictionary.tries_lower_case
    count_fn = partial(
        _count_words, patterns_of(essays.sparkSession), lists, *spelling_args
    )
    df = with_text_parts(essays, ["paragraphs", "sentences"])
    n_phrasal_verbs = match_count(
        phrases.inline["phrasal_verb"], f"lower({text.ESSAY_TEXT})"
    )
    df = df.withColumn("phrasal_verbs_count", n_phrasal_verbs)
    n_bigrams = "greatest(_words.n - 1, 0)"
    return extend(
        df.withColumn(
            "_words", apply_in_batches(count_fn, "paragraphs", _WORD_COUNTS_SCHEMA)
        ),
        percentage_of_unique_words="try_divide(_words.n_distinct, _words.n)",
        word_length_avg="try_divide(_words.n_chars, _words.n)",
        average_punctuation="try_divide(try_divide(_words.n_marks, _words.n), size(sentences))",
        repeats_bigram_percent=f"try_divide({n_bigrams} - _words.n_bigrams, {n_bigrams})",
        word_count_no_stopwords="_words.n - _words.n_stop",
        unique_linking_words_count="_words.n_connectives",
        linking_phrases_count="_words.n_phrases",
        spelling_mistakes_percent="try_divide(_words.n_misspelt, _words.n_checked)",
        mtld="_words.diversity",
        avg_cos_similarity="_words.similarity",
        paragraph_count="_words.n_paragraphs",
        avg_sentence_count_per_paragraph="try_divide(_words.n_ends, _words.n_paragraphs)",
        has_short_paragraphs="int(_words.n_short > 0)",
    )


def with_pair_shares(essays: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pairs``, a map from each space-joined pair of adjacent tags to its relative frequency."""
    if tagger.lexicon.inline and is_large_corpus(essays):
        share = partial(
            _compute_pair_shares,
            patterns_of(essays.sparkSession),
            tagger.lexicon.entries,
        )
        schema = "names array<string>, shares array<double>"
        df = essays.withColumn(
            "_found", apply_in_batches(share, text.sentences(text.ESSAY_TEXT), schema)
        )
        return extend(df, pairs="map_from_arrays(_found.names, _found.shares)").drop(
            "_found"
        )
    share = "struct(concat_ws(' ', first_tag, second_tag), share)"
    shares_df = tag_pair_shares(tagger.tag_neighbours(essays))
    shares_df = aggregate(
        shares_df, "text_id", pairs=f"map_from_entries(collect_list({share}))"
    )
    return extend(
        essays.join(shares_df.hint("merge"), "text_id", "left"),
        pairs="coalesce(pairs, map())",
    )


def with_tag_features(
    word_features_df: DataFrame, tagger: Tagger, pairs: Sequence[TagPair]
) -> DataFrame:
    """Add word-class ratios and tag-pair shares to the output of ``with_word_features``.

    The tagger's lexicon must be ``inline``.
    """
    count_fn = partial(
        _count_tags,
        patterns_of(word_features_df.sparkSession),
        tagger.lexicon.entries,
        pairs,
    )
    class_exprs = {
        name: f"zip_with(_tags.kinds, _tags.counts, (tag, n) -> if({condition}, n, 0))"
        for name, condition in WORD_CLASSES.items()
    }
    count_exprs = {
        name: f"aggregate({expr}, 0L, (a, b) -> a + b)"
        for name, expr in class_exprs.items()
    }
    n_verb_forms = f"size(array_remove({class_exprs['verbs_count']}, 0L))"
    share_exprs = (
        f"try_divide(_tags.pairs[{i}], _tags.n_pairs)" for i in range(len(pairs))
    )
    return extend(
        word_features_df.withColumn(
            "_tags", apply_in_batches(count_fn, "sentences", _TAG_COUNTS_SCHEMA)
        ),
        number_of_tags="_tags.n_pairs",
        lowercase_starts="_tags.n_lowercase_starts",
        **word_class_ratios_from_counts(
            count_exprs, n_verb_forms, "_words.n", "_words.n_articles"
        ),
        **dict(zip(map(pair_column, pairs), share_exprs, strict=True)),
    )
