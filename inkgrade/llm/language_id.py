"""Language identification by Bayesian fusion of text, declared language and hostname.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The last two factors are learned without labels, by summing the corpus's text-only posteriors per
group. Priors are smoothed hierarchically (host, domain, TLD, corpus), so a new host falls back on
its parent levels. The estimates are leave-one-out: each row is excluded from the sums used to score
it. The sums are pre-aggregated within tasks and the join strategy is chosen by measured size, so a
single large host does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql, array, let, literal, literal_array, struct
from inkgrade.llm.expressions import named_struct, with_struct_fields
from inkgrade.llm.language_model import (
    UNDETERMINED,
    TrigramLanguageModel,
    parse_language_tag,
)
from inkgrade.operators.lookup import LookupTable, estimate_table_bytes
from inkgrade.session import materialize

# Country-code TLDs whose main language has a different code. Any other TLD, such as de or fr,
# is treated as a hint for the language with the same code, if there is one.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "ca": "en",
    "ch": "de",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "ie": "en",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "se": "sv",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

# Prior weight of each hint, before it is updated with evidence from the corpus.
_TRUST_IN_SUFFIX, _TRUST_IN_MARKUP = 0.7, 0.9

_HOST_LEVELS = ("suffix", "domain", "host")
_GROUP_COLUMNS = (*_HOST_LEVELS, "declared")
_OUTPUT_COLUMNS = ("language", "confidence", "text_language", "kept")
_DOMAIN_PATTERN = literal(
    r"(?:^|\.)([^.]++(?:\.(?:ac|co|com|edu|gov|net|org)(?=\...$))?\.[^.]++)$"
)


def _normalise_weights(weights: Sql) -> Sql:
    total = "aggregate(weights, 0D, (so_far, weight) -> so_far + weight)"
    return let(
        "weights", weights, let("total", total, "transform(weights, w -> w / total)")
    )


def _most_probable_language(posterior: Sql, languages: Sql) -> Sql:
    return f"element_at({languages}, int(array_position({posterior}, array_max({posterior}))))"


def _apply_language_hint(
    prior: Sql, hint: Sql, languages: Sql, hint_weight: float
) -> Sql:
    """Shift a fraction ``hint_weight`` of ``prior`` to the ``hint`` language, if it is known."""
    mixture = (
        f"{1 - hint_weight}D * share + if({languages}[n] = {hint}, {hint_weight}D, 0D)"
    )
    return _normalise_weights(f"transform({prior}, (share, n) -> {mixture})")


def _smoothed_prior(group: str, parent_prior: Sql, strength: float) -> Sql:
    """Smooth the group's leave-one-out distribution with ``strength`` pseudo-counts from its parent."""
    leave_one_out_mass = f"greatest({group}_mass[n] - own[n], 0D)"
    return _normalise_weights(
        f"transform({parent_prior}, (share, n) -> {leave_one_out_mass} + {float(strength)}D * share)"
    )


def identify_languages(
    df: DataFrame,
    model: TrigramLanguageModel,
    text: Sql = "text",
    host: Sql = "NULL",
    declared: Sql = "NULL",
    min_confidence: float = 0.65,
    strength: float = 10.0,
    only: Sequence[str] = (),
) -> DataFrame:
    """Add the most probable ``language`` and its posterior ``confidence`` to every row.

    ``text``, ``host`` and ``declared`` are SQL expressions over ``df``. ``text_language`` is the
    prediction from the text alone. ``kept`` is true if the language is determined with at least
    ``min_confidence``. ``strength`` is the number of rows at which a group's own distribution has
    the same weight as its parent's.

    Use ``only`` to pass through just a few narrow columns: they are materialized with the scores,
    so each text is scored once. Otherwise it is scored twice, which is cheaper than storing a copy.

    Text that matches no language, is null or has no letters is undetermined and not kept. A null
    host or declared language contributes no evidence. Ties are broken alphabetically. Duplicate
    rows are all counted and get identical results, empty input gives empty output, and other
    columns pass through unless their name collides with an output column.
    """
    languages = literal_array(model.languages)
    passthrough_columns = [
        name for name in only or df.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    features = select(
        df,
        row=struct(passthrough_columns) if passthrough_columns else "true",
        origin="spark_partition_id()",
        text=text,
        host=f"trim(TRAILING '.' FROM lower(string({host})))",
        declared=parse_language_tag(declared),
    )
    features = extend(
        features.withColumn("scores", model.log_likelihoods("text")).drop("text"),
        suffix="nullif(regexp_extract(host, '[.]([^.]++)$'), '')",
        domain=f"nullif(regexp_extract(host, {_DOMAIN_PATTERN}), '')",
    )
    likelihoods = let(
        "top", "array_max(scores)", "transform(scores, score -> exp(score - top))"
    )
    has_letters = "exists(scores, score -> score != 0)"
    features = with_struct_fields(
        features,
        named_struct(own=_normalise_weights(likelihoods), has_letters=has_letters),
    )
    if only:
        features = materialize(features.drop("scores"), "text-languages")

    sum_expr = array(f"sum(own[{n}])" for n in range(len(model.languages)))
    sums = materialize(
        aggregate(features.filter("has_letters"), *_GROUP_COLUMNS, own=sum_expr),
        "language-sums",
    )
    n_bytes = estimate_table_bytes(sums)
    for group in _GROUP_COLUMNS:
        mass_lookup = LookupTable(aggregate(sums, group, own=sum_expr), group, n_bytes)
        features = mass_lookup.attach(
            features, group, "origin", **{f"{group}_mass": "own"}
        )

    corpus_masses = [
        (mass or 0) + 1 for mass in aggregate(sums, own=sum_expr).first().own
    ]
    corpus_prior = literal_array(mass / sum(corpus_masses) for mass in corpus_masses)
    tld_map = (
        f"map({', '.join(literal(x) for pair in TLD_LANGUAGES.items() for x in pair)})"
    )
    prior = _apply_language_hint(
        corpus_prior,
        f"coalesce({tld_map}[suffix], suffix)",
        languages,
        _TRUST_IN_SUFFIX,
    )
    for level in _HOST_LEVELS:
        prior = _smoothed_prior(level, prior, strength)
    # By Bayes' rule, P(declared | language) is proportional to this divided by the corpus prior.
    declared_prior = _apply_language_hint(
        corpus_prior, "declared", languages, _TRUST_IN_MARKUP
    )
    declared_prior = _smoothed_prior("declared", declared_prior, strength)
    combined = f"zip_with({prior}, {declared_prior}, (p, q) -> p * q)"
    posterior = _normalise_weights(
        f"transform({combined}, (p, n) -> p * own[n] / {corpus_prior}[n])"
    )

    language = f"if(has_letters, {_most_probable_language('posterior', languages)}, '{UNDETERMINED}')"
    prediction = named_struct(
        language=language,
        confidence="if(has_letters, array_max(posterior), 0D)",
        text_language=f"if(has_letters, {_most_probable_language('own', languages)}, '{UNDETERMINED}')",
        kept=f"{language} != '{UNDETERMINED}' AND array_max(posterior) >= {float(min_confidence)}D",
    )
    result = with_struct_fields(features, let("posterior", posterior, prediction))
    return result.select(
        *(result["row"][name].alias(name) for name in passthrough_columns),
        *_OUTPUT_COLUMNS,
    )
