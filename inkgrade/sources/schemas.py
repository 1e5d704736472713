"""Schema definitions for all input tables."""

from __future__ import annotations

from inkgrade.functions.sql import column

Schema = dict[str, str]

SCORES = ("cohesion", "syntax", "vocabulary", "phraseology", "grammar", "conventions")

EMBEDDING_WIDTH = 32
TOKEN_STATE_WIDTH = 16

ESSAY: Schema = {"text_id": "string", "full_text": "string"}
SCORE_COLUMNS: Schema = dict.fromkeys(SCORES, "double")
SUBMISSION: Schema = {"submission_id": "bigint", "submitted_at": "timestamp"}

# Feature columns archived for essays from previous years, in table order.
_ARCHIVE_COLUMNS: Schema = {
    "excl_quest_sign_count": "bigint",
    "contractions_count": "bigint",
    "capitalized_mistakes": "double",
    "word_count": "bigint",
    "sentence_count": "bigint",
    "paragraph_count": "bigint",
    "avg_word_count_per_paragraph": "double",
    "avg_sentence_count_per_paragraph": "double",
    "has_short_paragraphs": "bigint",
    "difficult_word_count": "bigint",
    "spelling_mistake_count": "bigint",
    "spelling_mistakes_percent": "double",
    "unique_linking_words_count": "bigint",
    "percentage_of_unique_words": "double",
    "unique_linking_phrases_count": "bigint",
    "word_count_no_stopwords": "bigint",
    "mtld": "double",
    "average_punctuation": "double",
    "punct_mistake": "bigint",
    "sentiment_compound": "double",
    "word_length_avg": "double",
    "digits_counter": "bigint",
    "repeats_bigram_percent": "double",
    "repeats_trigram_percent": "double",
    "repeats_fourgram_percent": "double",
    "verbs_count": "double",
    "nouns_count": "double",
    "adjectives_count": "double",
    "adverbs_count": "double",
    "articles_count": "double",
    "modal_count": "double",
    "ielts_phrases_count": "bigint",
    "phrasal_verbs_count": "bigint",
    "avg_word_count_per_sentence": "double",
    "count_chars": "bigint",
    "count_words_in_quotes": "bigint",
    "sentiment_difference_sentence": "double",
    "sentiment_difference_paragraph": "double",
    "boilerplate": "double",
    "specificity": "double",
    "verb_tense_count_percent": "double",
    "foreign_word_count": "double",
    "avg_cos_similarity": "double",
    "topic_0": "double",
    "topic_1": "double",
    "topic_2": "double",
    "topic_3": "double",
    "topic_4": "double",
    "topic_5": "double",
    "number_of_tags": "bigint",
    "pair_dt_nn": "double",
    "pair_in_dt": "double",
    "pair_to_vb": "double",
    "pair_jj_nn": "double",
    "pair_nn_in": "double",
    "pair_prp_vbp": "double",
    "pair_prp_md": "double",
    "pair_dt_jj": "double",
    "pair_nns_vbp": "double",
    "pair_cc_prp": "double",
    "pair_vb_dt": "double",
    "pair_nn_nn": "double",
    "pair_wdt_vbz": "double",
    "pair_sym_sym": "double",
}
ARCHIVE_FEATURES = tuple(_ARCHIVE_COLUMNS)

TABLES: dict[str, Schema] = {
    "graded_essays": ESSAY | SCORE_COLUMNS | {"prompt_id": "bigint"},
    "new_essays": ESSAY | SUBMISSION | {"prompt_id": "bigint"},
    "essay_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "second_marks": {
        "mark_id": "bigint",
        "text_id": "string",
        "rater_id": "bigint",
        **SCORE_COLUMNS,
        "marked_at": "timestamp",
    },
    "feature_archive": {"text_id": "string"} | SCORE_COLUMNS | _ARCHIVE_COLUMNS,
    "embedding_archive": {"text_id": "string", "embedding": "array<float>"},
    "tagged_tokens": {
        "text_id": "string",
        "sent_no": "int",
        "pos": "int",
        "tok": "string",
        "tag": "string",
        "starts_word": "boolean",
    },
    "token_states": {
        "text_id": "string",
        "pos": "int",
        "mask": "int",
        "vec": "array<float>",
    },
    "phrase_lists": {"list_name": "string", "phrase": "string"},
    "spelling_words": {"word": "string"},
    "tag_lexicon": {"word": "string", "tag": "string"},
    "encoder_vocab": {"piece": "string", "vec": "array<float>"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{column(name)} {dtype}" for name, dtype in schema.items())
