"""PII span detection patterns and the labeling functions that vote on their matches.

Conditions are SQL expressions over ``value`` (the matched text) and ``before`` (the lowercased text
immediately preceding it). A labeler votes 1 for a span, -1 against it, or 0 to abstain. The lists
used by the gazetteer labelers are documented in ``gazetteers``.
"""

from __future__ import annotations

from dataclasses import dataclass

from inkgrade.functions.sql import Sql, let, literal
from inkgrade.llm.expressions import named_struct

LABELERS = ("regex", "gazetteer", "context")

_NON_PII_KEYWORDS = (
    "build checksum commit invoice isbn order serial sha1 sha256 sku tracking version"
)


def matches(pattern: str, expr: Sql = "value") -> Sql:
    """Build a predicate that checks whether ``expr`` contains a match for a regular expression."""
    return f"({expr} RLIKE {literal(pattern)})"


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _preceded_by(keywords: str, reach: int = 16) -> Sql:
    """Build a predicate that checks for a keyword ending within ``reach`` characters before the span."""
    return matches(
        rf"(?<!\p{{L}}){_regex_alternation(keywords.split())}(?!\p{{L}}).{{0,{reach}}}\z",
        "before",
    )


def _vote(positive: Sql = "false", negative: Sql = "false") -> Sql:
    return f"CASE WHEN {positive} THEN 1 WHEN {negative} THEN -1 ELSE 0 END"


def _gazetteer_lookups(list_name: str, words: Sql, vote: int) -> Sql:
    """Build lookups that return ``vote`` if any element of ``words`` is in the named gazetteer."""
    lookup = named_struct(key=f"'{list_name}:' || lower(word)", vote=str(vote))
    return f"transform({words}, word -> {lookup})"


def _prefixes(min_length: int, max_length: int) -> Sql:
    return (
        f"transform(sequence({min_length}, {max_length}), width -> left(value, width))"
    )


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0L, (total, term) -> total + term % 10 + term div 10)"""
_IS_CARD_NUMBER = let(
    "digits", _DIGITS, f"if(digits RLIKE '^.{{13,19}}$', {_LUHN_SUM} % 10 = 0, false)"
)
_IBAN = "replace(value, ' ', '')"
_IBAN_REMAINDER = f"""aggregate(split(substring({_IBAN}, 5) || left({_IBAN}, 4), ''), 0,
    (rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97)"""
_WORDS = "split(value, ' ')"
_FIRST_WORD, _LAST_WORD = (
    f"array(substring_index(value, ' ', {side}))" for side in (1, -1)
)
# Matches alternating runs of digits and letters, as in a random key, except hex digests of common lengths.
_HIGH_ENTROPY_PATTERN = (
    r"^(?!(?:\p{XDigit}{8}){4,8}$)(?=.{16}).*?(?:[0-9]++[A-Za-z]++){3}"
)


@dataclass(frozen=True)
class SpanDetector:
    """Detects the leftmost non-overlapping matches of ``pattern`` that satisfy ``valid``.

    ``votes`` holds one expression per labeler; without it, spans are accepted unconditionally.
    ``gate`` is a cheap prefilter over ``body`` (the text) and ``has_digit`` that must be true for
    every text with a match. The first of the ``lookups`` found in a gazetteer determines the
    gazetteer vote, falling back to the entry in ``votes`` if none is found.
    """

    kind: str
    pattern: str
    gate: Sql = "has_digit"
    valid: Sql = "true"
    votes: tuple[Sql, Sql, Sql] | None = None
    lookups: tuple[Sql, ...] = ()


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
EXACT_DETECTORS = (
    SpanDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gate="contains(body, '@')",
    ),
    SpanDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        valid="forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    SpanDetector("card", r"[0-9](?:[\x20-]?[0-9])++", valid=_IS_CARD_NUMBER),
    SpanDetector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", valid=matches(r"^[0-9]{9,15}$", _DIGITS)
    ),
)

CANDIDATE_DETECTORS = (
    SpanDetector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        gate="contains(body, 'at]') OR contains(body, 'at)')",
        votes=(
            _vote(matches(r"[\[(]dot[\])]")),
            "-1",
            _vote(_preceded_by("contact correo courriel email mail write")),
        ),
        lookups=(
            _gazetteer_lookups(
                "mail_ending", "slice(split(value, '[^A-Za-z]'), -1, 1)", 1
            ),
        ),
    ),
    SpanDetector(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        gate="has_digit AND contains(body, ':')",
        votes=(
            _vote(matches(r"^(?:\w+:){7}\w+$|^\w{4}(?::\w+)*::"), "true"),
            "0",
            _vote(_preceded_by("address client host ip ipv6")),
        ),
        lookups=(_gazetteer_lookups("ip_prefix", _prefixes(4, 4), 1),),
    ),
    SpanDetector(
        "card",
        r"(?<!\w)(?:[0-9]{13,19}+|[0-9]{4}(?:[ .-][0-9]{4}){3})(?!\w)",
        votes=(
            _vote(_IS_CARD_NUMBER, "true"),
            "-1",
            _vote(
                _preceded_by("amex card carte kreditkarte mastercard tarjeta visa"),
                _preceded_by(_NON_PII_KEYWORDS),
            ),
        ),
        lookups=(_gazetteer_lookups("card_prefix", _prefixes(1, 4), 0),),
    ),
    SpanDetector(
        "phone",
        r"(?<![\w.-])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"(?:[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{2}(?:[ .][0-9]{2}){3})(?!\w|[.-][0-9])",
        votes=(
            _vote(
                matches(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|^[0-9]{3}-[0-9]{3}-[0-9]{4}$")
            ),
            "0",
            _vote(
                _preceded_by(
                    "call cell fax mobile phone tel tél telefon teléfono téléphone"
                ),
                _preceded_by(_NON_PII_KEYWORDS),
            ),
        ),
        lookups=(
            _gazetteer_lookups("toll_free_code", f"array(left({_DIGITS}, 3))", -1),
        ),
    ),
    SpanDetector(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        votes=(
            _vote(matches(r"^(?!000|666|9)...-(?!00)..-(?!0000)"), "true"),
            "0",
            _vote(
                _preceded_by("security ssn taxpayer"), _preceded_by(_NON_PII_KEYWORDS)
            ),
        ),
        lookups=(_gazetteer_lookups("sample_number", "array(value)", -1),),
    ),
    SpanDetector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        votes=(
            _vote(f"{_IBAN_REMAINDER} = 1", "true"),
            "0",
            _vote(
                _preceded_by("account compte cuenta iban konto"),
                _preceded_by(_NON_PII_KEYWORDS),
            ),
        ),
        lookups=(
            _gazetteer_lookups(
                "iban_length", f"array(left(value, 2) || length({_IBAN}))", 1
            ),
        ),
    ),
    SpanDetector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{10,}+",
        votes=(
            _vote(
                matches(_HIGH_ENTROPY_PATTERN, "left(value, 65)"),
                matches(r"^[A-Za-z]++(?:[_-][A-Za-z]++)++[_-]?[0-9]{1,4}$"),
            ),
            "0",
            _vote(
                _preceded_by(
                    "bearer contraseña key passe password passwort secret token",
                    reach=5,
                ),
                _preceded_by(_NON_PII_KEYWORDS),
            ),
        ),
        lookups=(
            _gazetteer_lookups("key_prefix", _prefixes(3, 11), 1),
            _gazetteer_lookups(
                "placeholder_word", "split(left(value, 256), '[^A-Za-z]+')", -1
            ),
        ),
    ),
    SpanDetector(
        "address",
        r"[0-9](?<![\w.-].)[0-9]{0,4}+,?(?: (?:avenida|avenue|calle|rue)(?: de la| del| de| du)?)?"
        r"(?: \p{Lu}\p{Ll}++){1,4}+",
        votes=(
            _vote(
                matches(r"^\S+ \p{Ll}|(?:gasse|straße|strasse)$"),
                matches(r"^(?:19|20)..\b"),
            ),
            "-1",
            _vote(
                _preceded_by("address adresse dirección habite lives ship vive wohnt")
            ),
        ),
        lookups=(
            _gazetteer_lookups(
                "street_word", f"if(size({_WORDS}) > 2, {_WORDS}, array())", 1
            ),
        ),
    ),
    SpanDetector(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
        gate="true",
        votes=(
            _vote(
                matches(r"..(?:guez|mann|ndez|opoulos|ovich|owski|sson)$"),
                matches(r"(?:ity|ment|ness|tion)$"),
            ),
            "0",
            _vote(
                _preceded_by(
                    "dr herr frau mme mr mrs ms name prof señor señora signed", reach=4
                )
            ),
        ),
        lookups=(
            _gazetteer_lookups("thing_word", _LAST_WORD, -1),
            _gazetteer_lookups(
                "given_name", f"slice({_WORDS}, 1, size({_WORDS}) - 1)", 1
            ),
            _gazetteer_lookups("thing_word", _FIRST_WORD, -1),
        ),
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(detector.kind for detector in EXACT_DETECTORS + CANDIDATE_DETECTORS)
)

# Candidate features that the span classifier uses in addition to the labeler votes.
SHAPE_FEATURES = (
    matches(r"^[0-9]+$"),
    matches(r"^\P{N}+$"),
    matches(r"\p{L}[0-9]|[0-9]\p{L}"),
    matches(r"^\P{Ll}*\p{Lu}\P{Ll}*$", "left(value, 64)"),
    matches(r"[()\[\]]"),
    matches("-"),
    matches(" "),
    "(length(value) >= 16)",
    "(length(value) >= 32)",
    matches(r"[:=] ?[\"']?\z", "before"),
    matches(r"[.!?\n] ?\z", "before"),
)
