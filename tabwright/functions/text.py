"""Text expressions: rule-based cleaning, tokenization and glob matching."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    translate,
)

from tabwright.functions.arrays import bind_once
from tabwright.functions.numbers import as_column

# A token is a run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def clean_text(
    column: Column | str, chars_to_delete: str, replacements: Iterable[tuple[str, str]]
) -> Column:
    """Delete the given characters, lowercase, then replace literal substrings in order.

    Each replacement is one left-to-right pass and ignores word boundaries.
    """
    text = lower(translate(column, chars_to_delete, ""))
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def tokenize(column: Column | str) -> Column:
    """Lowercase the text and extract all tokens in order."""
    return regexp_extract_all(lower(column), lit(TOKEN_PATTERN), 0)


def ngrams(column: Column | str, sizes: Iterable[int]) -> Column:
    """Return all token n-grams of the given sizes as space-separated strings."""

    def build_ngrams(tokens: Column, size: int) -> Column:
        def join_tokens(last_token: Column, start: Column) -> Column:
            prefix = [
                part
                for offset in range(size - 1)
                for part in (get(tokens, start + offset), lit(" "))
            ]
            return concat(*prefix, last_token)

        return (
            transform(F.slice(tokens, size, F.size(tokens)), join_tokens)
            if size > 1
            else tokens
        )

    return bind_once(
        tokenize(column),
        lambda tokens: concat(*(build_ngrams(tokens, size) for size in sizes)),
    )


def ngram_size(term: Column | str) -> Column:
    """Count the tokens in an n-gram produced by ``ngrams``."""
    return octet_length(term) - octet_length(replace(term, lit(" "))) + 1


def matches_glob(path: Column | str, pattern: str) -> Column:
    """Check whether a path matches a glob pattern; ``*`` and ``?`` never match ``/``."""
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    regex = "".join(
        wildcards.get(character) or re.escape(character) for character in pattern
    )
    return as_column(path).rlike(rf"\A{regex}\z")
