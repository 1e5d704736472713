"""SQL expressions that extract language signals from a raw web page's ``url`` and ``html``."""

from __future__ import annotations

from inkgrade.functions.sql import Sql, literal

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_LANG_ATTRIBUTE_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_LANG_HEADER_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*+>)|&#?\w+;"

HOST: Sql = f"nullif(regexp_extract(url, {literal(_HOST_PATTERN)}), '')"
DECLARED_LANGUAGE: Sql = "coalesce({}, {})".format(
    *(
        f"nullif(regexp_extract(html, {literal(p)}), '')"
        for p in (_LANG_ATTRIBUTE_PATTERN, _LANG_HEADER_PATTERN)
    )
)
PAGE_TEXT: Sql = f"regexp_replace(html, {literal(_BOILERPLATE_PATTERN)}, ' ')"
