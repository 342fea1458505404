"""Translations stored as JSON objects keyed by language. Any other value, including malformed JSON, is plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    sha1,
    size,
    transform,
    try_element_at,
    when,
)

from rowferry.functions.basics import Expression, as_column, is_empty, is_true, once
from rowferry.functions.ordering import sort_key

BASE_LANGUAGE = "en_US"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_translations(text: Expression) -> Column:
    """Parse a language-to-text map. Returns null unless the entire value is a single JSON object."""
    column = as_column(text)
    # Spark's parser ignores trailing content after a complete value. To detect it, wrap the value in an array where it
    # must be the only element before a sentinel. The sentinel is the value's hash, so the input cannot spoof it.
    sentinel = sha1(column.cast("binary"))
    wrapped = when(
        column.rlike(r"\A\s*\{"),
        concat(lit("["), column, lit(',{"end":"'), sentinel, lit('"}]')),
    )

    def unwrap_if_valid(elements: Column) -> Column:
        is_single_object = (size(elements) == 2) & (get(elements, 1)["end"] == sentinel)
        return when(is_single_object, _deduplicate_languages(get(elements, 0)))

    return once(
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON), unwrap_if_valid
    )


def to_translation_map(text: Expression) -> Column:
    """Convert a value to a language-to-text map, assigning plain text to the base language."""
    column = as_column(text)
    fallback_map = when(column.isNotNull(), create_map(lit(BASE_LANGUAGE), column))
    return coalesce(parse_translations(column), fallback_map)


def get_translated_text(
    text: Expression,
    lang: str = BASE_LANGUAGE,
    default: str | None = None,
    *,
    skip_empty: bool = False,
    any_language: bool = True,
) -> Column:
    """Return the text in `lang`, falling back to the first language, then `default`. Plain text passes through.

    Languages are ordered by key length, then lexicographically. `skip_empty` treats an empty string in `lang` as
    missing; `any_language=False` disables the fallback to another language.
    """
    column = as_column(text)

    def select_translation(translations: Column) -> Column:
        selected = (
            when(translations[lang] != "", translations[lang])
            if skip_empty
            else translations[lang]
        )
        if any_language:
            selected = coalesce(selected, _get_first_language_text(translations))
        return when(translations.isNull(), column).otherwise(selected)

    return coalesce(once(parse_translations(column), select_translation), lit(default))


def has_content(text: Expression) -> Column:
    """Check that the value is not null, an empty string or an empty JSON object."""
    is_empty_object = as_column(text).rlike(r"\A[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z")
    return ~(is_empty(text) | is_true(is_empty_object))


def _get_first_language_text(translations: Column) -> Column:
    sort_keys = transform(
        map_keys(translations), lambda lang: sort_key([length(lang), lang])
    )
    return try_element_at(translations, array_min(sort_keys)["_1"])


def _deduplicate_languages(translations: Column) -> Column:
    """Keep the last entry for each language. JSON allows duplicate keys, and the parser retains all of them."""
    langs = map_keys(translations)

    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(langs, index + 2, size(langs)), entry["key"])

    has_duplicates = size(array_distinct(langs)) < size(langs)
    return when(
        has_duplicates, map_from_entries(F.filter(map_entries(translations), is_last))
    ).otherwise(translations)
