"""Weighted lexicon scoring that matches all terms in one Aho-Corasick pass over normalized text."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import ahocorasick

# Map Cyrillic, Greek and extended Latin letters to the ASCII letters they resemble.
HOMOGLYPHS = str.maketrans(
    "авекмнорстухіјѕһԁԝαβεηικμνορτυχıɡ",
    "abekmhopctyxijshdwabenikmvoptuxig",
)
# Map leetspeak digits and symbols to the letters they replace.
LEETSPEAK = str.maketrans("01345789@$!", "oieastbgasi")

_LEETSPEAK_RUN = re.compile(r"[01345789@$!][01345789@$!]*")
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each mapping on first lookup."""

    def __init__(self, convert: Callable[[str], str]):
        self._convert = convert

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._convert(chr(code_point)))


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category[0] not in "LMN":
        return " "
    if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS):
        return f" {character} "
    return character.casefold().translate(HOMOGLYPHS)


def _skeleton_character(character: str) -> str:
    return unicodedata.normalize("NFD", character)[0].replace("l", "i")


_FOLDED = _LazyTranslationTable(_normalize_character)
_OUTLINE = _LazyTranslationTable(_skeleton_character)


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak within words only, not in standalone numbers or trailing punctuation."""
    follows_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    if follows_letter and precedes_letter:
        return run[0].translate(LEETSPEAK)
    if follows_letter:
        return run[0].rstrip("@$!").translate(LEETSPEAK)
    return run[0].lstrip("@!").translate(LEETSPEAK) if precedes_letter else run[0]


def normalize_words(text: str | None) -> list[str]:
    """Tokenize text, normalizing case, width, homoglyphs, leetspeak and invisible characters.

    In scripts written without spaces, each character is treated as a word.
    """
    normalized = unicodedata.normalize("NFKC", text or "")
    return _LEETSPEAK_RUN.sub(_decode_leetspeak, normalized).translate(_FOLDED).split()


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


class PhraseMatcher:
    """Matches whole words and phrases, ignoring matches inside an exception phrase.

    The automaton runs on a skeleton of the text, with accents stripped and l mapped to i. An
    unaccented term matches anything with the same skeleton; an accented term must match exactly.
    """

    def __init__(
        self, terms: Iterable[str], exceptions: Iterable[str], pivot_words: int
    ):
        self._pivot_words = pivot_words
        self._automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((t, t) for t in terms),
            *((e, None) for e in exceptions),
        ]:
            if words := normalize_words(phrase):
                skeleton = _join_and_pad(words).translate(_OUTLINE)
                _, spellings = self._automaton.get(skeleton, (0, {}))
                spellings[_join_and_pad(words)] = term
                self._automaton.add_word(skeleton, (len(skeleton), spellings))
        self._automaton.make_automaton()

    def densities(self, text: str | None) -> dict[str, float]:
        """Return each matched term's count divided by (1 + word count / `pivot_words`)."""
        words = normalize_words(text)
        if not words or not len(self._automaton):
            return {}
        normalized = _join_and_pad(words)
        matches = []
        exception_offsets = set()
        for end, (length, spellings) in self._automaton.iter(
            normalized.translate(_OUTLINE)
        ):
            start = end + 1 - length
            candidates = (normalized[start : end + 1], *filter(str.isascii, spellings))
            if spelling := next(filter(spellings.__contains__, candidates), None):
                if spellings[spelling] is None:
                    exception_offsets.update(range(start, end))
                else:
                    matches.append((spellings[spelling], range(start, end)))
        counts = Counter(
            term for term, span in matches if not exception_offsets.issuperset(span)
        )
        return {
            term: n / (1 + len(words) / self._pivot_words) for term, n in counts.items()
        }


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that score a text as the sigmoid of `bias` plus the weighted term densities.

    Texts much shorter than `pivot_words` are scored by match count, longer ones by match rate.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -3.0
    pivot_words: int = 100

    def matcher(self) -> PhraseMatcher:
        return PhraseMatcher(self.weights, self.exceptions, self.pivot_words)

    def score(self, densities: Mapping[str, float]) -> float:
        logit = self.bias + math.fsum(
            self.weights[term] * d for term, d in densities.items()
        )
        return (1 + math.tanh(logit / 2)) / 2


# Common English insults and threats, and harmless phrases that contain some of them.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "fuck you",
    "go to hell",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "kill yourself",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "piece of shit",
    "scum",
    "scumbag",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
EXCEPTION_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "winners and losers",
)
ENGLISH_LEXICON = Lexicon(dict.fromkeys(INSULTS, 4.5), EXCEPTION_PHRASES)
