"""Features of an essay's length, sentences, paragraphs and repetition.

They depend only on the essay text, so they are plain projections that need no shuffle or Python
UDF and also work on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from inkgrade.frames import extend, select
from inkgrade.functions import sequences, text
from inkgrade.functions.sql import Sql, is_in
from inkgrade.functions.tags import ARTICLES
from inkgrade.functions.text import ESSAY_TEXT

MIN_PARAGRAPH_WORDS = 4
MIN_PARAGRAPH_SENTENCES = 3

_STARTS_LOWER_CASE = text.has_match("sentence", r"\A\p{Ll}")
_IS_VALID_PARAGRAPH = text.has_match(
    "paragraph", rf"(?U)\A(?:\s*+\S++){{{MIN_PARAGRAPH_WORDS}}}"
)

# Intermediate columns shared by the metrics. The second layer depends on the first.
_TEXT_PARTS: tuple[dict[str, Sql], ...] = (
    {
        "lowered": f"lower({ESSAY_TEXT})",
        "words": text.words(ESSAY_TEXT),
        "plain_words": text.plain_words(ESSAY_TEXT),
        "phrase_words": text.phrase_words(ESSAY_TEXT),
        "sentences": text.sentences(ESSAY_TEXT),
        "paragraphs": text.paragraphs(ESSAY_TEXT),
        "punctuation": f"length({ESSAY_TEXT}) - length({text.remove_punctuation(ESSAY_TEXT)})",
    },
    {
        "concordance": sequences.concordance("plain_words"),
        "lowercase_starts": f"size(filter(sentences, sentence -> {_STARTS_LOWER_CASE}))",
        "paragraph_marks": f"""transform(
            filter(paragraphs, paragraph -> {_IS_VALID_PARAGRAPH}),
            paragraph -> {text.end_mark_count("paragraph")})""",
        "paragraph_cosines": sequences.adjacent_cosine_similarities(
            f"transform(paragraphs, paragraph -> {text.plain_words('paragraph', min_length=2)})"
        ),
    },
)

# Metric name -> SQL expression over the intermediate columns above.
TEXT_METRICS: dict[str, Sql] = {
    "char_count": f"bigint(length({ESSAY_TEXT}))",
    "word_count": "bigint(size(words))",
    "percentage_of_unique_words": "try_divide(size(array_distinct(words)), size(words))",
    "word_length_avg": "try_divide(length(array_join(words, '')), size(words))",
    "article_count": f"bigint(size(filter(words, word -> {is_in('word', ARTICLES)})))",
    "sentence_count": "bigint(size(sentences))",
    "capitalized_mistakes": "if(lowercase_starts > 0, 1 / size(sentences), 0D)",
    "lowercase_start_rate": "try_divide(lowercase_starts, size(sentences))",
    "punctuation_count": "bigint(punctuation)",
    "average_punctuation": "try_divide(try_divide(punctuation, size(words)), size(sentences))",
    "paragraph_count": "bigint(size(paragraph_marks))",
    "avg_sentence_count_per_paragraph": sequences.mean("paragraph_marks"),
    "has_short_paragraphs": f"int(exists(paragraph_marks, n -> n < {MIN_PARAGRAPH_SENTENCES}))",
    "repeats_bigram_percent": sequences.ngram_repeat_rate("words", 2),
    "repeats_trigram_percent": sequences.ngram_repeat_rate("words", 3),
    "repeats_fourgram_percent": sequences.ngram_repeat_rate("words", 4),
    "n_tokens": "bigint(size(plain_words))",
    "mtld": sequences.mtld("concordance"),
    "n_pairs": "bigint(size(paragraph_cosines))",
    "avg_cos_similarity": f"coalesce({sequences.mean('paragraph_cosines')}, 0D)",
}


def with_text_parts(essays: DataFrame, expressions: Iterable[Sql]) -> DataFrame:
    """Add the intermediate text columns that ``expressions`` reference, computing each once.

    Columns already present in ``essays`` are reused.
    """
    combined_sql, layers = " ".join(expressions), []
    for layer in reversed(_TEXT_PARTS):
        required = set(re.findall(r"\w+", combined_sql)).difference(essays.columns)
        layers.append({name: expr for name, expr in layer.items() if name in required})
        combined_sql = " ".join([combined_sql, *layers[-1].values()])
    for layer in filter(None, reversed(layers)):
        essays = extend(essays, **layer)
    return essays


def measure(essays: DataFrame, names: Iterable[str], *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the named ``TEXT_METRICS``, one row per input row."""
    exprs = {name: TEXT_METRICS[name] for name in names}
    return select(with_text_parts(essays, exprs.values()), *keep_cols, **exprs)


def _explode_with_word_counts(
    essays: DataFrame, segments: Sql, pos_col: str, text_col: str
) -> DataFrame:
    df = essays.selectExpr(
        "text_id", f"posexplode({segments}) AS ({pos_col}, {text_col})"
    )
    return extend(df, n_words=f"bigint(size({text.words(text_col)}))")


def split_sentences(essays: DataFrame) -> DataFrame:
    """Return one row per sentence, with its index and word count."""
    return _explode_with_word_counts(
        essays, text.sentences(ESSAY_TEXT), "sent_no", "sentence"
    )


def split_paragraphs(essays: DataFrame) -> DataFrame:
    """Return one row per paragraph, with its index, word count and end punctuation count."""
    df = _explode_with_word_counts(
        essays, text.paragraphs(ESSAY_TEXT), "par_no", "paragraph"
    )
    return extend(df, n_marks=f"bigint({text.end_mark_count('paragraph')})")
