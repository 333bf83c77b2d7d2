"""Regex-based column expressions for detecting personal data (PII) and credentials."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    substr,
    when,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amanda Ana Anna Anne Barbara Camille Carmen Catherine Charlotte Chloé Claire Claudia "
    "Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa "
    "Lucía Margaret Maria Marie Mary María Monika Nancy Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel "
    "David Diego Edward François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis "
    "Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Steven Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEX = "[0-9A-Fa-f]"
HEXTET = f"{HEX}{{1,4}}"
# The first group of a global, a unique local or a link-local address.
IPV6_NETWORK = f"(?i:[23]{HEX}{{3}}|f[cd]{HEX}{{2}}|fe80):"
LEADING_ZERO = f"(?<=(?<!{HEX})0{{0,3}})0"
SECRET_LABEL = r"(?i:pass(?:word|wd)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
SECRET_CHAR = r"""[^\s"',;&<>]"""
# Entity kind -> (prefix, value) patterns. The non-sensitive prefix is preserved and the value is replaced.
PATTERNS = {
    "email": (
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    ),
    "secret": (
        rf"""{SECRET_LABEL}["']? ?(?:= ?["']?|: ?["']|: ?(?=[^\s\d]{{0,64}}\d))""",
        rf"(?={SECRET_CHAR}{{5,}}?[\p{{L}}\p{{N}}]){SECRET_CHAR}*[\p{{L}}\p{{N}}]",
    ),
    "access_key": (
        r"A[KS]IA(?=[A-Z0-9]{16})|gh[opsu]_|sk-|xox[abp]-",
        r"[A-Za-z0-9_-]{16,}",
    ),
    "ip_address": ("", rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)"),
    "ipv6_address": (
        IPV6_NETWORK,
        f"{HEXTET}(?::{HEXTET}){{6}}|(?:{HEXTET}:){{0,5}}(?::{HEXTET}){{1,6}}",
    ),
    "mac_address": ("", f"{HEX}{{2}}(?::{HEX}{{2}}){{5}}"),
    "iban": ("", r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    "card": ("", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    "social_security": ("", r"\d{3}-\d{2}-\d{4}"),
    "phone": (
        r"\+\d{1,3}[ .-]|\+\d|",
        r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|(?<=\+\d{1,3}[ .-]?)\d(?:[ .-]?\d){6,11}",
    ),
}
DIGIT_KINDS = ("iban", "card", "social_security", "phone")
CASE_INSENSITIVE_KINDS = ("email", "mac_address", "given_name", "surname")

NAME_WORD = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,40}(?:\p{Lu}\p{Ll}{1,40})?"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_GIVEN = "|".join(_ALL_GIVEN_NAMES)
_TITLE = "|".join(TITLES)
_NAME_PREFIX = rf"(?=\p{{Lu}})(?:(?:(?:{_TITLE})\. ?|(?:{_TITLE}) ){{1,3}}(?:{NAME_WORD} )?|(?:(?:{_GIVEN}) ){{1,3}})"
_FULL_NAME = rf"{_NAME_PREFIX}{NAME_WORD}(?:-{NAME_WORD})?"
_STRUCTURED_ENTITY = "|".join(
    f"(?:{lead})(?:{value})" for lead, value in PATTERNS.values()
)
FULL_NAME = f"{START}{_FULL_NAME}{END}"
ANY_ENTITY = f"{START}(?:{_STRUCTURED_ENTITY}|{_FULL_NAME}){END}"
STRUCTURED_ENTITY = f"{START}(?:{_STRUCTURED_ENTITY}){END}"
STRUCTURED_OR_CAPITALISED = f"{START}(?:{_STRUCTURED_ENTITY}|{NAME_WORD}){END}"


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of person names that follow a title or start with a known given name."""
    names = array_join(regexp_extract_all(text, lit(FULL_NAME), 0), " ")
    return array_except(regexp_extract_all(names, lit(NAME_WORD), 0), lit(TITLES))


def parse(mention: Column) -> Column:
    """Parse an entity mention into a struct of ``kind``, ``lead`` (the non-sensitive prefix) and ``value``."""

    def build_struct(kind: Column, prefix: Column) -> Column:
        return struct(
            kind.alias("kind"),
            prefix.alias("lead"),
            substr(mention, length(prefix) + 1).alias("value"),
        )

    cases = []
    for kind, (prefix, value) in PATTERNS.items():
        pattern = f"^({prefix})(?:{value})$"
        cases.append(
            when(
                mention.rlike(pattern),
                build_struct(lit(kind), regexp_extract(mention, pattern, 1)),
            )
        )
    name_kind = when(mention.isin(_ALL_GIVEN_NAMES), "given_name").when(
        mention.rlike(f"^{NAME_WORD}$"), "surname"
    )
    # Any remaining mention is a phone number whose country code is attached to the preceding word.
    return coalesce(*cases, build_struct(name_kind.otherwise("phone"), lit("")))


def identity(kind: Column, value: Column) -> Column:
    """Return an entity's canonical form: strip separators from numbers, and lowercase addresses and names."""
    return (
        when(kind.isin(*DIGIT_KINDS), regexp_replace(value, "[^0-9A-Z]", ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(value))
        .when(kind == "ipv6_address", _ipv6_groups(value))
        .otherwise(value)
    )


def _ipv6_groups(value: Column) -> Column:
    """Expand the last seven IPv6 groups, lowercased and without leading zeros. All-zero groups become empty."""
    omitted_groups = repeat(lit(":"), 8 - size(split(value, ":")))
    return lower(
        regexp_replace(
            regexp_replace(value, lit("(?<![^:]):"), omitted_groups), LEADING_ZERO, ""
        )
    )
