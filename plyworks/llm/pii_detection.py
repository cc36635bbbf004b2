"""Finding personal data and secrets in a text, as spans, with built-in expressions only."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.arrays import let, prefix_scan
from plyworks.llm.names import FEMALE, GIVEN_NAMES, MALE, TITLES

EMAIL = "email"
SECRET = "secret"
CARD = "card"
SSN = "ssn"
IP = "ip"
PHONE = "phone"
NAME = "name"
NUMERIC_KINDS = (CARD, SSN, PHONE)


def _any_of(*listed: str) -> str:
    return f"(?:{'|'.join(' '.join(listed).split())})"


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = (
    r"(?i:(?:api|access|private|secret)[_-]?key|password|passwd|secret|token)"
)

# Each shape is a kind, a lead-in that stays in the text, and the value that is replaced.
PII_PATTERNS = (
    (
        EMAIL,
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    (SECRET, r"AKIA|gh[opsru]_|sk-|xox[abp]-", r"[A-Za-z0-9-]{16,}+"),
    (SECRET, _SECRET_LABEL + r"[^\p{L}\p{N}\n]{1,16}?", r"[0-9A-Fa-f]{24,}+"),
    (
        SECRET,
        _SECRET_LABEL + r"""["']? ?[=:] ?["']?""",
        r"(?=[\w+/-]{0,63}\d)[\w+/-]{8,}+",
    ),
    (CARD, "", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    (SSN, "", r"\d{3}-\d\d-\d{4}"),
    (IP, "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    (PHONE, r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    (PHONE, r"\+(?:\d{1,3}[ .-]|\d)", r"\(?\d(?:[ .()-]{0,2}\d){6,12}"),
)

_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,40}+"
_TITLE = _any_of(*TITLES.values()) + r"\.? "
_KNOWN_GIVEN_NAME = rf"(?={_WORD}[ -]{_WORD})(?={_any_of(*GIVEN_NAMES.values())}[ -])"
_PERSON = rf"(?=\p{{Lu}})(?:(?:{_TITLE}){{1,3}}|{_KNOWN_GIVEN_NAME}){_WORD}(?:[ -]{_WORD}){{0,3}}"


def _with_word_boundaries(*patterns: str) -> str:
    """Any of the patterns, if no letter or digit adjoins it."""
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(patterns)})(?![\p{{L}}\p{{N}}])"


_ENTITIES = (*[f"(?:{lead})(?:{value})" for _, lead, value in PII_PATTERNS], _PERSON)
ANY_ENTITY = _with_word_boundaries(*_ENTITIES)
_ENTITY_OR_CAPITALISED = _with_word_boundaries(*_ENTITIES, _WORD)


def _make_part(
    before: Column, value: Column, kind: str | None, gender: Column | None = None
) -> Column:
    """A value, and how many bytes lie between the end of the part before it and its own end."""
    return F.struct(
        (F.octet_length(before) + F.octet_length(value)).alias("advance"),
        value.alias("value"),
        F.lit(kind).cast("string").alias("kind"),
        F.lit(gender).cast("string").alias("gender"),
    )


def _name_parts(gap: Column, person: Column) -> Column:
    """A part for each word of a name. A title's gender is noted on the given name that follows."""
    titles = F.regexp_extract(person, f"^(?:{_TITLE})*", 0)
    pieces = F.regexp_extract_all(
        F.substr(person, F.length(titles) + 1), F.lit("[^ -]+"), 0
    )
    is_female, is_male = (
        titles.rlike(rf"{_any_of(TITLES[g])}\.? ") for g in (FEMALE, MALE)
    )
    gender = F.when(F.size(pieces) > 1, F.when(is_female, FEMALE).when(is_male, MALE))
    first = _make_part(F.concat(gap, titles), pieces[0], NAME, gender)
    return F.transform(
        pieces,
        lambda piece, at: F.when(at == 0, first).otherwise(
            _make_part(F.lit(" "), piece, NAME)
        ),
    )


def _match_parts(gap: Column, found: Column) -> Column:
    """What one match consists of. A capitalised word on its own has no kind yet."""

    def try_shape(cases: Column, shape: tuple[str, str, str]) -> Column:
        kind, lead, value = shape
        whole = rf"\A({lead})({value})\z"
        before = F.concat(gap, F.regexp_extract(found, whole, 1))
        part = _make_part(before, F.regexp_extract(found, whole, 2), kind)
        return cases.when(found.rlike(whole), F.array(part))

    lone_word = F.when(
        found.rlike(rf"\A{_WORD}\z"), F.array(_make_part(gap, found, None))
    )
    return reduce(try_shape, PII_PATTERNS, lone_word).otherwise(_name_parts(gap, found))


def entity_spans(text: Column) -> Column:
    """The `start` (in bytes, from 0), `value`, `kind` and known `gender` of each entity in a text.

    A person is a title or a known given name with capitalised words after it. Each word of the
    name is an entity, also where the same text uses that word alone.
    """

    def located(parts: Column) -> Column:
        return F.zip_with(
            parts,
            prefix_scan(parts["advance"], lambda before, own: before + own),
            lambda part, end: F.struct(
                (end - F.octet_length(part["value"])).alias("start"),
                *[part[field].alias(field) for field in ("value", "kind", "gender")],
            ),
        )

    def entities(spans: Column) -> Column:
        def among(names: Column) -> Column:
            def is_entity(span: Column) -> Column:
                return span["kind"].isNotNull() | F.array_contains(names, span["value"])

            return F.filter(spans, is_entity)

        named = F.filter(spans, lambda span: span["kind"] == NAME)
        kept = let(F.array_distinct(named["value"]), among)
        return F.transform(
            kept, lambda s: s.withField("kind", F.coalesce(s["kind"], F.lit(NAME)))
        )

    def parts_after(gaps: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(_ENTITY_OR_CAPITALISED), 0)
        return F.flatten(
            F.transform(matches, lambda found, at: _match_parts(gaps[at], found))
        )

    return let(
        let(let(F.split(text, _ENTITY_OR_CAPITALISED), parts_after), located), entities
    )


def identity(kind: Column, value: Column) -> Column:
    """What all spellings of one entity have in common: a number's digits, a name's lower case."""
    return (
        F.when(kind.isin(*NUMERIC_KINDS), F.regexp_replace(value, r"\D", ""))
        .when(kind.isin(EMAIL, NAME), F.lower(value))
        .otherwise(value)
    )
