"""Page-path and query-string expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url: str | Column) -> Column:
    """The URL up to, not including, the first '?'; NULL stays NULL."""
    return F.substring_index(_col(url), "?", 1)


def path_or_none(url: str | Column) -> Column:
    """``url_path`` with '(none)' for a NULL URL."""
    return F.coalesce(url_path(url), F.lit("(none)"))


def query_string(url: str | Column) -> Column:
    """Text after the first '?', NULL when there is none."""
    u = _col(url)
    pos = F.instr(u, "?")
    return F.when(pos > 0, u.substr(pos + 1, F.length(u)))


def query_param(url: str | Column, name: str) -> Column:
    """Value of the first ``name=`` parameter of the query string, taken as
    written (no percent-decoding); NULL when absent."""
    prefix = name + "="
    params = F.split(query_string(url), "&")
    hit = F.try_element_at(F.filter(params, lambda p: p.startswith(prefix)), F.lit(1))
    return hit.substr(len(prefix) + 1, 1 << 30)


def utm_source(url: str | Column) -> Column:
    """Campaign source of a landing URL, '(none)' without one."""
    return F.coalesce(query_param(url, "utm_source"), F.lit("(none)"))


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def search_text(url: str | Column) -> Column:
    """The first ``q=`` value of a '/search?' URL as written, NULL for others."""
    u = _col(url)
    return F.when(u.startswith("/search?"), query_param(u, "q"))


def search_term(text: str | Column) -> Column:
    """Search text in Unicode NFC, lower-cased, trimmed, white-space runs made
    one space; NULL when nothing is left.  NFC takes every row through Python,
    so apply this to distinct texts, not to events."""
    term = F.trim(F.regexp_replace(F.lower(_nfc(_col(text))), "\\s+", " "))
    return F.when(term != "", term)
