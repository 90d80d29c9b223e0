"""Entity formats for format-preserving surrogates: the symbols allowed at each position.

These expressions read an entity's ``kind``, ``value``, ``gender`` (inferred from titles, positive
for female) and ``n_added`` (the number of positions added to its format). A format is an array with
one alphabet per position; choosing a symbol from each alphabet produces a surrogate.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    size,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from kinsift.llm.columns import nested_literal, let
from kinsift.llm.entities import NAME

# Replacement alphabets by character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюяії]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高郑梁谢宋唐许韩冯邓曹",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねのまみむめも",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノマミムメモ",
    r"\p{IsHangul}": "김이박최정강조윤장임민서준지현우영수",
    r"\p{IsArabic}": "ابتجحدرزسشصعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवशसह",
    r"\p{IsThai}": "กขคงจชดตทนบปพมยรลวสห",
}
_HEX_LETTERS = "abcdef"
SIGNIFICANT = r"[\p{L}\p{N}]"
SEPARATOR = r"[^\p{L}\p{N}]"

# Typical final letters of (female, male) names, by script.
NAME_ENDINGS = {
    r"\p{IsLatin}": ("a", "dklnors"),
    r"\p{IsCyrillic}": ("ая", "длмнрс"),
    r"\p{IsGreek}": ("αη", "ς"),
    r"\p{IsArabic}": ("ة", "دلمنر"),
}

# Each position of an IPv4 address is an octet. Maps its digit count, or "any", to
# (first value, number of values).
_OCTET_RANGES = {"1": (0, 10), "2": (10, 90), "3": (100, 156), "any": (0, 256)}


def infer_entity_format() -> Column:
    """Infer a format that preserves each character's script and class (digit, vowel, consonant).

    Check digits are excluded from the format.
    """
    kind, value, n_added = map(col, ("kind", "value", "n_added"))
    padded_value = concat(value, repeat(right(lpad(value, 1, "0"), lit(1)), n_added))

    def apply_kind_rules(alphabets: Column) -> Column:
        def preserve_prefix(n_fixed: int, n_check_digits: int) -> Column:
            variable_alphabets = F.slice(
                alphabets, n_fixed + n_check_digits + 1, size(alphabets)
            )
            return concat(
                extract_significant_chars(left(value, lit(n_fixed))), variable_alphabets
            )

        ending = coalesce(_gendered_ending(value), try_element_at(alphabets, lit(-1)))
        return (
            when(kind == "card", preserve_prefix(1, n_check_digits=1))
            .when(kind == "iban", preserve_prefix(2, n_check_digits=2))
            .when(
                kind == NAME.name,
                array_append(F.slice(alphabets, 1, size(alphabets) - 1), ending),
            )
            .otherwise(alphabets)
        )

    n_digits = transform(
        split(value, r"\."), lambda octet: length(octet).cast("string")
    )
    ipv4_format = when(n_added == 0, n_digits).otherwise(
        array_repeat(lit("any"), n_added + 3)
    )
    return when(kind == "ipv4", ipv4_format).otherwise(
        let(_infer_alphabets(padded_value), apply_kind_rules)
    )


def alphabet_sizes() -> Column:
    """Return the alphabet size at each position of the ``format`` column."""
    is_ipv4 = col("kind") == "ipv4"
    return transform(
        "format", lambda x: when(is_ipv4, _octet_range(x)[1]).otherwise(length(x))
    )


def render_value(symbol_indices: Column) -> Column:
    """Render a value by taking symbol ``symbol_indices[n]`` at each position n of ``format``."""
    kind = col("kind")

    def add_check_digits(text: Column) -> Column:
        card_case = when(kind == "card", concat(text, _luhn_check_digit(text)))
        return card_case.when(kind == "iban", _with_iban_check_digits(text)).otherwise(
            text
        )

    octets = zip_with(
        "format",
        symbol_indices,
        lambda range_key, n: (_octet_range(range_key)[0] + n).cast("string"),
    )
    symbols = zip_with(
        "format", symbol_indices, lambda alphabet, n: substr(alphabet, n + 1, lit(1))
    )
    text = let(array_join(symbols, ""), add_check_digits)
    return when(kind == "ipv4", array_join(octets, ".")).otherwise(text)


def extract_significant_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit(SIGNIFICANT), 0)


def _infer_alphabets(template: Column) -> Column:
    def select_alphabet(char: Column, is_hex: Column) -> Column:
        alphabet = when(is_hex & (char >= "a"), _HEX_LETTERS)
        for char_class, letters in _ALPHABETS.items():
            alphabet = alphabet.when(char.rlike(char_class), letters)
        return alphabet.otherwise(string.ascii_lowercase)

    return let(
        template.rlike(r"^(?=.*\d)[0-9a-f]+$") | col("kind").isin("ipv6", "mac"),
        lambda is_hex: transform(
            extract_significant_chars(template),
            lambda char: select_alphabet(char, is_hex),
        ),
    )


def _gendered_ending(name: Column) -> Column:
    """Return the final letters allowed for a name's gender, or null if unconstrained.

    The gender comes from the name's titles, falling back to its last letter.
    """
    last_char = right(name, lit(1))
    gender = col("gender")
    ending = lit(None)
    for script, (female, male) in NAME_ENDINGS.items():
        by_title = when(gender > 0, female).when(gender < 0, male)
        script_ending = by_title.when(last_char.isin(*female), female).when(
            last_char.isin(*male), male
        )
        ending = when(last_char.rlike(script), script_ending).otherwise(ending)
    return ending


def _octet_range(range_key: Column) -> Column:
    return nested_literal(_OCTET_RANGES, "map<string, array<int>>")[range_key]


def _luhn_check_digit(payload: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(extract_significant_chars(reverse(payload)), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return pmod(-total, lit(10)).cast("string")


def _with_iban_check_digits(text: Column) -> Column:
    """Insert the mod-97 check digits between the country code and the account number."""
    country = left(text, lit(2))
    account = substr(text, lit(3))
    remainder = aggregate(
        transform(
            extract_significant_chars(concat(account, country)),
            lambda c: conv(c, 36, 10),
        ),
        lit(0),
        lambda acc, digits: concat(acc.cast("string"), digits).cast("int") % 97,
    )
    return concat(
        country, lpad((98 - remainder * 100 % 97).cast("string"), 2, "0"), account
    )
