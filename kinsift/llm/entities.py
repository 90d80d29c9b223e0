"""PII detection rules: regex patterns for identifiers and heuristics for person names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    translate,
    when,
)


class EntityPattern(NamedTuple):
    """The Java regular expressions that define an entity type.

    A mention matches ``shape`` and satisfies the lookarounds ``before`` and ``after``. ``head`` and
    ``tail`` match a non-identifying prefix and suffix, which are preserved in the surrogate.
    """

    name: str
    shape: str
    before: str = ""
    after: str = ""
    head: str = ""
    tail: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
# Compressed addresses must be global, link-local or private, to avoid matching slice and scope
# syntax in source code.
_IPV6_NETWORK = (
    rf"(?:[23]\p{{XDigit}}{{3}}{_IPV6_GROUP}|(?i:fe80|f[cd]\p{{XDigit}}{{2}}))"
)
_STREET_PREFIX = "(?:Avenida|Calle|Paseo) "
_STREET_SUFFIX = " (?:Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|Terrace)"
_STREET_NAME = r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){0,2}"
_KEY_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[oprsu]_|glpat-|hf_|xox[abprs]-|sk-|[sr]k_(?:live|test)_)"
)
_ASSIGNMENT = r"""[:=]\s?["']?"""
_SECRET_LABEL = r"""(?i:token|secret|(?:api|access|secret|private)[_-]?key)["']?\s?"""
_PASSWORD_LABEL = r"""(?i:passw(?:or)?d|passphrase|pwd)["']?\s?"""
_PASSWORD_CHARACTER = r"[\w+/!@#$%^&*~?.-]"
_PHONE_LABEL = r"(?i:tel|phone|mobile|fax|telefon|teléfono)\.?:? "
_PEM_BOUNDARY = "-----{} [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
_KEY_BEGIN, _KEY_END = map(_PEM_BOUNDARY.format, ("BEGIN", "END"))

# In priority order: if several patterns match, the first is used.
IDENTIFIERS = (
    EntityPattern(
        "private_key",
        rf"{_KEY_BEGIN}(?:(?:[^-]++|-(?!-))++{_KEY_END}|(?:\s++[A-Za-z\d+/=]{{16,}}+)++)",
        head=_KEY_BEGIN,
        tail=_KEY_END,
    ),
    EntityPattern(
        "email",
        r"[\p{L}\p{M}\p{N}._%+-]{1,128}+@(?:[\p{L}\p{N}-]{1,63}\.){1,10}[A-Za-z]{2,24}",
        tail=r"\.[A-Za-z]+",
    ),
    EntityPattern(
        "card",
        r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}|\d{11,12})",
        before=r"(?<!\d\.)",
    ),
    EntityPattern(
        "ipv4",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        before=r"(?=\d)(?<!\d\.)",
        after=r"(?!\.\d)",
    ),
    EntityPattern("national_id", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "phone",
        r"(?=[\d(+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ ()-]{0,2}\d){8,13}|0[1-9](?:[ .]\d\d){4}"
        r"|(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ /-])\d{3,4}[ -]?\d{3,4})",
        head=r".*?(?=(?:\d\D*){9}$)",
    ),
    EntityPattern(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,27}"
        r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: \d{1,3})?)",
    ),
    EntityPattern(
        "ipv6",
        rf"\p{{XDigit}}{{1,4}}+{_IPV6_GROUP}{{7}}"
        rf"|{_IPV6_NETWORK}{_IPV6_GROUP}{{0,4}}:{_IPV6_GROUP}{{1,6}}",
    ),
    EntityPattern("mac", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityPattern(
        "api_key",
        rf"{_KEY_PREFIX}(?=[\w-]{{0,64}}[\dA-Z])[\w-]{{16,}}+",
        head=_KEY_PREFIX,
    ),
    EntityPattern("web_token", r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", head="eyJ"),
    EntityPattern(
        "street",
        rf"\d{{1,5}}+[A-Za-z]? {_STREET_NAME}{_STREET_SUFFIX}"
        rf"|{_STREET_PREFIX}{_STREET_NAME},? \d{{1,4}}",
        head=_STREET_PREFIX,
        tail=_STREET_SUFFIX,
    ),
    EntityPattern(
        "han_name",
        r"[王李张刘陈杨黄赵吴周林佐鈴高田伊渡山中小]\p{IsHan}{0,3}?",
        after="(?=先生|女士|小姐|さん|様)",
    ),
    EntityPattern(
        "local_phone", r"\d(?:[ .-]?\d){6,11}", before=rf"(?=\d)(?<={_PHONE_LABEL})"
    ),
)

# Secrets that can only be detected from context: inside a URL, or after a label.
SECRETS = (
    EntityPattern(
        "secret",
        r"[^\s/@]{1,128}+",
        before=r"(?<=:)(?<=://[^\s/:@]{0,64}:)",
        after="(?=@)",
    ),
    EntityPattern(
        "secret",
        rf"(?=[\w+/-]{{20}}|{_PASSWORD_CHARACTER}*\d){_PASSWORD_CHARACTER}{{6,}}+",
        before=f"(?<={_ASSIGNMENT})(?<={_PASSWORD_LABEL}{_ASSIGNMENT})",
    ),
    EntityPattern(
        "secret",
        r"(?=[\w+/-]{20}|[\w+/-]*\d)[\w+/-]{6,}+(?:\.[\w-]{8,}+){0,2}",
        before=f"(?:(?<={_ASSIGNMENT})(?<={_SECRET_LABEL}{_ASSIGNMENT})|(?<=Bearer ))",
    ),
)

# A single word of a person name. The tail matches gendered suffixes of Slavic and Greek surnames.
_CAPITALISED = r"(?:Mc|Mac|O['’])?\p{Lu}\p{Ll}++"
_CAPITALS = r"\p{Lu}{2,}+"
_ARABIC = r"\p{IsArabic}{2,}+"
NAME = EntityPattern(
    "name",
    f"(?:{_CAPITALISED}|{_CAPITALS}|{_ARABIC})",
    tail=r"(?<=...)(?iu:(?:ов|ев|ин)а?|ск(?:ий|ая)|[oe]va?|sk[ai]|ος|ου|ης)",
)

# Titles, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Signora Госпожа السيدة الدكتورة".split(),
    "male": "Mr Sir Herr Monsieur Señor Sr Signor Господин السيد الدكتور".split(),
    None: "Dr Prof".split(),
}

# Phrases that introduce a name, and non-identifying particles within a name.
_INTRODUCTIONS = (
    "[Mm]y name is|m['’]appelle|[Mm]e llamo|Name ist|(?:Author|Patient|Signed):"
)
_PARTICLES = "van von der den de del della di da la dos bin ibn بن بنت".split()

# Surname suffixes, used to detect a full name whose given name is not in GIVEN_NAMES.
_SURNAME_ENDINGS = """
    ini elli etti otti ucci cchi nchi sson nson lson rson nsen rsen [^ ]{2}[dnrp]ez mann stein
    [^ ]{3}(?:[oe]va?|sk[aiy]) wicz [oe]vi[cć] enko escu poulos oğlu [^ ]{3}(?:[ое]ва?|ск(?:ий|ая))
""".split()

# Common given names by script and gender. A name is only replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Amelia Ana Angela Anna Anne Barbara Camille Carmen Carol Catherine Charlotte
        Claire Claudia Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer
        Jessica Julia Julie Karen Katrin Laura Linda Lisa Lucía Margaret Maria Marie Marta
        Mary Michelle Monika Nancy Nathalie Olivia Patricia Petra Priya Rachel Rebecca Sabine Sandra
        Sarah Sofia Sophie Susan Ursula
        """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel
        David Diego Edward Eric François George Hans Henry Jacques James Javier John José Joseph
        Juan Jürgen Kevin Klaus Luis Lukas Manuel Marco Matthew Michael Miguel Mohammed Nicolas
        Oliver Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas
        William Wolfgang
        """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия
        """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей
        """.split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("arabic", "male"): "إبراهيم أحمد حسين خالد طارق محمد مصطفى يوسف".split(),
}

# Accented letters and their unaccented equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿćčğłńřšşžάέήίόύώё"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyyccglnrsszαεηιουωе"

# Caseless scripts don't put spaces around numbers, so their letters count as word boundaries.
_START = r"(?<![\p{Lu}\p{Ll}\p{N}_])"
_END = r"(?![\p{Lu}\p{Ll}\p{N}])"
_NAME_START = r"(?=[\p{Lu}\p{IsArabic}])(?<!\p{IsArabic})"
_NAME_END = rf"{_END}(?!\p{{IsArabic}})"
_IDENTIFIER = "|".join(
    f"{p.before}(?:{p.shape}){p.after}" for p in (*IDENTIFIERS, *SECRETS)
)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _accent_insensitive_pattern(name: str) -> str:
    """Build a regex that matches ``name`` regardless of accents."""
    accent_pairs = list(zip(_ACCENTED, _UNACCENTED))
    char_classes = (
        char + "".join(a for a, base in accent_pairs if base == char)
        for char in normalise_name(name)
    )
    return "".join(
        f"[{letters}]" if len(letters) > 1 else letters for letters in char_classes
    )


def normalise_name(name: str) -> str:
    return name.lower().translate(str.maketrans(_ACCENTED, _UNACCENTED))


def normalise_text(text: Column) -> Column:
    """Lowercase ``text`` and strip its accents."""
    return translate(lower(text), _ACCENTED, _UNACCENTED)


def _title_pattern(titles: Sequence[str]) -> str:
    """Build a regex for a title and its trailing space.

    Uppercase titles require a dot, to avoid false positives such as "MS WORD".
    """
    return (
        rf"(?:{_regex_alternation(titles)}\.?|{_regex_alternation(titles).upper()}\.) "
    )


_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_TITLE = _title_pattern(_ALL_TITLES)
_GIVEN_NAME = _regex_alternation(
    _accent_insensitive_pattern(name)
    for names in GIVEN_NAMES.values()
    for name in names
)
_INITIAL = r"\p{Lu}\. "
_NEXT_WORD = rf"[ -](?:{_INITIAL}){{0,2}}(?:{_regex_alternation(_PARTICLES)} ){{0,2}}{NAME.shape}{_NAME_END}"
_NAME_PREFIX = (
    rf"(?:(?:{_TITLE}){{1,3}}|(?<=[:elost] )(?<=(?:{_INTRODUCTIONS}) )(?!{_TITLE}))"
)
_KNOWN_PAIR = (
    rf"(?={NAME.shape}{_NEXT_WORD})(?:(?<given>(?iu:{_GIVEN_NAME}))(?! \k<given>{_END}){_NEXT_WORD}"
    rf"|{_CAPITALISED} {_CAPITALISED}(?<={_regex_alternation(_SURNAME_ENDINGS)}){_END})"
)
# Arabic has no capitals, so a name's third word can't be distinguished from the surrounding text.
_FULL_NAME = (
    rf"{_NAME_START}(?:{_NAME_PREFIX}{NAME.shape}{_NAME_END}(?:{_NEXT_WORD})?"
    rf"|{_KNOWN_PAIR}(?:(?<!\p{{IsArabic}}){_NEXT_WORD})?)(?:-{NAME.shape})?"
)

# Pattern placeholder, replaced per row with the names found in that row's text.
_NAMES_PLACEHOLDER = "<names>"


def has_entity(text: Column) -> Column:
    return coalesce(
        text.rlike(f"{_START}(?:{_IDENTIFIER}|{_FULL_NAME}){_END}"), lit(False)
    )


def extract_names(text: Column) -> Column:
    """Return the distinct words of the person names in ``text``.

    A name follows a title or an introduction, starts with a known given name, or is two capitalised
    words of which the second has a surname suffix. It may contain initials and particles, which are
    not extracted.
    """
    full_names = regexp_extract_all(text, lit(f"{_START}{_FULL_NAME}{_END}"), 0)
    words = regexp_extract_all(array_join(full_names, " "), lit(NAME.shape), 0)
    return array_except(
        words, lit([*_ALL_TITLES, *map(str.upper, _ALL_TITLES), *_PARTICLES])
    )


def extract_titled_names(text: Column, gender: str) -> Column:
    """Return the distinct words that follow a title of the given ``gender``."""
    title_prefix = (
        f"{_title_pattern(TITLES[gender])}(?:{_title_pattern(TITLES[None])})*"
    )
    return array_distinct(
        regexp_extract_all(text, lit(f"{_START}{title_prefix}({NAME.shape})"), 1)
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a per-row regex that matches identifiers and ``names``, including standalone mentions.

    A word that starts another proper noun, such as "White" in "White House", is not matched.
    """
    name_pattern = f"(?:{_NAMES_PLACEHOLDER}){_NAME_END}"
    continuation_lookbehind = rf"(?<={_TITLE}|(?:{_NAMES_PLACEHOLDER}|{_regex_alternation(_PARTICLES)})[ -]|{_INITIAL})"
    standalone_lookahead = rf"(?! (?!{name_pattern}|{_TITLE})\p{{Lu}}\p{{Ll}})"
    person_pattern = replace(
        lit(
            f"{_NAME_START}(?={name_pattern})(?:{continuation_lookbehind}{name_pattern}|{name_pattern}{standalone_lookahead})"
        ),
        lit(_NAMES_PLACEHOLDER),
        concat_ws("|", lit("(?!)"), names),
    )
    return concat(lit(f"{_START}(?:{_IDENTIFIER}|"), person_pattern, lit(f"){_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of its ``kind`` and the ``head`` and ``tail`` to preserve."""

    def extract_parts(pattern: EntityPattern) -> Column:
        head = (
            regexp_extract(mention, f"^(?:{pattern.head})", 0)
            if pattern.head
            else lit("")
        )
        tail = (
            regexp_extract(mention, f"(?:{pattern.tail})$", 0)
            if pattern.tail
            else lit("")
        )
        return struct(
            lit(pattern.name).alias("kind"), head.alias("head"), tail.alias("tail")
        )

    parsed = extract_parts(SECRETS[0])
    for pattern in reversed((*IDENTIFIERS, NAME)):
        parsed = when(
            mention.rlike(f"^(?:{pattern.shape})$"), extract_parts(pattern)
        ).otherwise(parsed)
    return parsed
