"""Detect person names in a text from context cues, and extract candidate name words."""

from collections.abc import Iterator
from itertools import pairwise

import regex

from cashtide.llm.person_names import FAMILY, FEMALE, GIVEN, MALE, SCRIPTS

Span = tuple[int, int, str]

# Maps each title to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("السيدة श्रीमती גברת".split(), FEMALE),
    **dict.fromkeys("السيد श्री אדון".split(), MALE),
    **dict.fromkeys("Dr Mx Prof Professor Senator President Judge".split(), GIVEN),
}
# Honorific suffixes for Chinese, Japanese and Korean names.
HONORIFICS = "さん 様 氏 先生 女士 小姐 씨 님".split()

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein name ist",
    "je m['’]appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

# Context words that indicate a person when they precede or follow a full name.
NAME_PREFIX_CUES = """
    dear hi hello thanks regards sincerely signed by contact ask asked met meet told said says name
    author cc friend colleague neighbour neighbor wife husband son daughter patient customer
""".split()
NAME_SUFFIX_CUES = """
    said says wrote writes told asked called replied explained added thinks believes lives married
    died who aged
""".split()

# Capitalised words to exclude from names: common sentence starters and organisation suffixes.
NAME_STOPWORDS = """
    a an the this that these those and but or if when while then so however also yes no not all i
    you he she it we they his her our their my your there here what who how why is was are in on at
    of to for from with by as after before today yesterday tomorrow meanwhile finally please sorry
    well
""".split()
ORGANISATIONS = """
    inc ltd llc corp gmbh company group bank foundation institute university press news times
    license software
""".split()
PARTICLES = "de del della da di du la van von der den bin al".split()

_GIVEN_NAMES = {
    name.lower(): kind
    for script in SCRIPTS.values()
    for kind, names in ((FEMALE, script.female), (MALE, script.male))
    for name in names.split()
}


def _build_alternation(words) -> str:
    return f"(?i:{'|'.join(words)})"


_TITLE = "|".join(TITLES)
_INTRODUCTION = _build_alternation(INTRODUCTIONS)
_EXCLUDED = _build_alternation(
    [*NAME_STOPWORDS, *ORGANISATIONS, *NAME_PREFIX_CUES, *TITLES]
)
_WORD = rf"(?=\p{{Lu}})(?!{_EXCLUDED}\b)\p{{Lu}}(?:[-'’]\p{{Lu}}|[\p{{L}}\p{{M}}])++"
_KNOWN = rf"(?=[\p{{Lu}}\p{{Lo}}]){_build_alternation(_GIVEN_NAMES)}\b"
_CASELESS = r"(?=[\p{Arabic}\p{Devanagari}\p{Hebrew}])\p{Lo}[\p{Lo}\p{M}]{2,}"
_UNSPACED = r"\p{Han}{2,4}|\p{Hangul}{2,4}"
_TITLED = rf"(?:(?P<title>{_TITLE})\.? ){{1,4}}"
_PARTICLES = f"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_FAMILY = (
    rf"(?:(?:(?P<given>{_KNOWN})|\p{{Lu}}\.) ){{0,3}}{_PARTICLES}(?P<family>{_WORD})"
)
_FULL = rf"(?P<given>{_WORD}) {_FAMILY}(?! {_build_alternation(ORGANISATIONS)}\b)"

_NAME = regex.compile(
    r"\b(?:"
    rf"(?:{_TITLED}(?:(?P<given>{_WORD}) )?|(?P<given>{_KNOWN}) ){_FAMILY}"
    rf"|(?<=\b{_INTRODUCTION} )(?P<given>{_WORD})(?: {_FAMILY})?"
    rf"|(?<=\b{_build_alternation(NAME_PREFIX_CUES)}[,:]?\s{{1,2}}){_FULL}"
    rf"|{_FULL}(?=,? {_build_alternation(NAME_SUFFIX_CUES)}\b|, \d\d,| [<(][\w.+-]+@)"
    rf"|(?P<family>{_WORD}), (?P<given>{_KNOWN})(?! \p{{Lu}}\p{{L}})"
    rf"|{_TITLED}(?:(?P<given>{_KNOWN}) )?(?!{_KNOWN}|(?:{_TITLE})\b)(?P<family>{_CASELESS})"
    rf"|(?=\p{{Lo}})(?P<given>{_KNOWN}))"
    rf"|(?P<family>{_UNSPACED}) ?(?:{'|'.join(HONORIFICS)})"
)
# Prefilter for candidate start offsets. Matching the full pattern only at these is much faster.
_NAME_START = regex.compile(
    rf"[\p{{Lu}}\p{{Lo}}](?:(?<=\p{{Lo}})|(?<!\p{{L}}.)"
    rf"(?:(?=\S{{0,64}}+ {_PARTICLES}\p{{Lu}})|(?<={_INTRODUCTION} .)))"
)
_ANY_WORD = regex.compile(
    r"(?:[^\P{L}\p{Han}\p{Hangul}]++(?:\p{M}++|[-'’](?=\p{Lu}))?)++|\p{Han}+|\p{Hangul}+"
)
_NAME_WORD = regex.compile(f"{_WORD}|{_CASELESS}|{_UNSPACED}")
_NAME_GAP = regex.compile(rf",? (?:\p{{Lu}}\. )?{_PARTICLES}")

# Prefilter for texts: one that does not match has no name detectable from context.
NAME_HINT = rf"(?:\p{{Lu}}[\pL\pM]+,?|(?:{_TITLE})\.|{_INTRODUCTION}) {_PARTICLES}\p{{Lu}}|\p{{Lo}}"


def find_names_in_context(text: str) -> Iterator[list[Span]]:
    """Yield each detected name as a list of ``(start, end, kind)`` spans, one per name part.

    A name matches if it follows a title or an introduction, or contains a known given name. Other
    pairs of capitalised words match only next to a context cue. In caseless scripts, a family name
    can only be identified by a title or honorific.
    """
    last_end = 0
    for start in (candidate.start() for candidate in _NAME_START.finditer(text)):
        if start < last_end or not (name_match := _NAME.match(text, start)):
            continue
        last_end = name_match.end()
        title_kinds = (TITLES[title] for title in name_match.captures("title"))
        gender = next((kind for kind in title_kinds if kind != GIVEN), None)
        given_spans = [
            (*span, gender or _GIVEN_NAMES.get(word.lower(), GIVEN))
            for span, word in zip(
                name_match.spans("given"), name_match.captures("given")
            )
        ]
        yield given_spans + [(*span, FAMILY) for span in name_match.spans("family")]


def all_words(text: str) -> set[str]:
    return set(_ANY_WORD.findall(text))


def iter_candidate_name_words(text: str) -> Iterator[tuple[int, str, str, str]]:
    """Yield ``(start, word, separator, next_word)`` for each word that could be part of a name.

    ``separator`` and ``next_word`` are empty unless another candidate directly follows the word.
    """
    matches = (match for match in _ANY_WORD.finditer(text) if not match[0].islower())
    matches = (match for match in matches if _NAME_WORD.fullmatch(match[0]))
    for match, next_match in pairwise([*matches, None]):
        separator = next_match and _NAME_GAP.fullmatch(
            text, match.end(), next_match.start()
        )
        yield match.start(), match[0], *(
            (separator[0], next_match[0]) if separator else ("", "")
        )
